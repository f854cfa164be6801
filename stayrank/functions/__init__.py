"""Column expressions shared by the operators; all Spark built-ins."""
from stayrank.functions.scores import price_sigmoid, service_sigmoid
from stayrank.functions.formatting import format_amount, offer_map, text_or_empty
from stayrank.functions.time import utc_date

__all__ = [
    "price_sigmoid",
    "service_sigmoid",
    "format_amount",
    "offer_map",
    "text_or_empty",
    "utc_date",
]
