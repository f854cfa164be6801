"""All tunable constants of the build and the serving queries in one place."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RankConfig:
    """Parameters of the ranking build.

    The defaults reproduce the production ranking: matches are accepted above
    a similarity of 0.85, hotels are grouped into 70 location clusters, and
    review recency is measured against the ranking date 2020-09-08.
    """

    # Date the ranking is computed for; review ages are counted up to it.
    as_of: _dt.date = _dt.date(2020, 9, 8)

    # Match acceptance: similarity strictly above this, best rank only.
    min_similarity: float = 0.85
    accepted_rank: int = 1

    # Proposing matches: how far a hotel may lie from a listing, and how many
    # hotels are kept per listing.
    candidate_km: float = 1.0
    candidates: int = 4

    # Service area box in degrees (all bounds strict), and the latitude
    # range outside which the provider's latitude replaces the hotel's.
    lon_min: float = 102.0
    lon_max: float = 115.0
    lat_min: float = 8.0
    lat_max: float = 25.0
    lat_repair_low: float = 8.0
    lat_repair_high: float = 24.0

    # Corrections of the production rules, all off by default:
    # also repair longitudes outside the box from the provider value;
    # keep a hotel whose providers lack coordinates when its own are valid;
    # leave out reviews dated on or after the ranking date;
    # in name folding, replace the longer term first and fold đ to d.
    repair_longitude: bool = False
    keep_without_provider_coordinates: bool = False
    drop_future_reviews: bool = False
    name_terms_longest_first: bool = False

    # Location clustering.
    clusters: int = 70
    seed: int = 20200908
    kmeans_restarts: int = 3
    kmeans_max_iter: int = 300
    points_per_partition: int = 50_000

    # Scoring constants.
    quantity_factor: float = 1.44
    review_weight: float = 5.0
    price_base: float = 3.0
    service_scale: float = 40.0
    service_price_weight: float = 7.0

    # Location search: weight of a match at each level, weight of the
    # cluster expansion, number of clusters and hotels in the expansion.
    province_weight: float = 0.8
    district_weight: float = 0.9
    street_weight: float = 1.05
    expansion_weight: float = 0.69
    search_clusters: int = 2
    lowest_price_clusters: int = 1
    expansion_size: int = 10
    page_size: int = 5

    # Output lists.
    max_images: int = 10
    excerpts_per_hotel: int = 3
    excerpt_min_words: int = 20

    # Size bound (rows) below which a side of a join is broadcast.
    broadcast_max_rows: int = 200_000
    # The same for a side that holds nothing but ids (tens of MB at this bound).
    broadcast_max_ids: int = 2_000_000

    # Click-through model.
    holdout_modulus: int = 10
    model_features: tuple = field(
        default=(
            "rank_on_page",
            "price",
            "star_number",
            "rating_level",
            "reviews_number",
            "overall_score",
        )
    )

    def as_of_literal(self) -> str:
        return self.as_of.isoformat()

    def with_settings(self, settings: dict[str, str]) -> "RankConfig":
        """A copy with fields replaced from text values, parsed by each field's type."""
        changes = {}
        for name, text in settings.items():
            if name not in self.__dataclass_fields__:
                raise KeyError(f"unknown setting {name}")
            current = getattr(self, name)
            if isinstance(current, bool):
                value = text.strip().lower() in ("1", "true", "yes", "on")
            elif isinstance(current, _dt.date):
                value = _dt.date.fromisoformat(text)
            elif isinstance(current, tuple):
                value = tuple(x.strip() for x in text.split(",") if x.strip())
            else:
                value = type(current)(text)
            changes[name] = value
        return replace(self, **changes)


DEFAULT = RankConfig()
