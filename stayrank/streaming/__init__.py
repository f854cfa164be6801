"""Structured Streaming jobs over the action log and the price crawl."""

from stayrank.streaming.jobs import (
    stream_hotel_actions_hourly,
    stream_listing_mean_price,
    stream_mapped_logs,
    stream_trending_provinces,
)

__all__ = [
    "stream_hotel_actions_hourly",
    "stream_listing_mean_price",
    "stream_mapped_logs",
    "stream_trending_provinces",
]
