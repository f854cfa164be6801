"""Data-quality reports: source validation, quarantines and match review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.operators.clean import LISTING_KEY, accepted_candidates
from stayrank.operators.mapping import COORDS, inside_box, repaired_latitude


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _rule_row(name: str, rule: str, value: DataFrame) -> DataFrame:
    return value.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                        F.col("v").cast("long").alias("bad_rows"))


def table_report(name: str, df: DataFrame, extra: dict | None = None,
                 distinct_key: str | None = None) -> DataFrame:
    """Rows, repeated rows, nulls per column and extra rules of one table, one row per rule.

    One aggregation pass gives the counts; one grouping on all columns gives
    the repeated rows; with ``distinct_key`` one more gives the repeated keys.
    """
    rules = {"rows": F.count(F.lit(1))}
    rules.update({f"null_{c}": _count_if(F.col(c).isNull()) for c in df.columns})
    rules.update(extra or {})
    wide = df.agg(*[expr.cast("long").alias(rule) for rule, expr in rules.items()])
    out = wide.unpivot([], list(rules), "rule", "bad_rows").select(
        F.lit(name).alias("table_name"), "rule", "bad_rows")
    repeated = df.groupBy(*df.columns).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))
    out = out.unionByName(_rule_row(name, "repeated_rows", repeated))
    if distinct_key is not None:
        keys = df.agg((F.count(F.lit(1)) - F.countDistinct(distinct_key)).alias("v"))
        out = out.unionByName(_rule_row(name, f"repeated_{distinct_key}", keys))
    return out


def source_validation_report(sources: dict[str, DataFrame], cfg: RankConfig = DEFAULT) -> DataFrame:
    """One row per (table, rule) with the number of rows that meet the rule."""
    extras = {
        "hotel_mapping": {
            "bad_url": F.count(F.when(F.col("url").isNull() | (F.col("url") == ""), 1)),
            "no_address": F.count(F.when(F.col("address").isNull(), 1)),
        },
        "cosine_hotel": {
            "accepted": F.count(F.when(
                (F.col("similar_point") > cfg.min_similarity) & (F.col("rank_point") == cfg.accepted_rank), 1)),
        },
    }
    reports = []
    for name, df in sources.items():
        key = "id" if name == "hotel_logging" else None
        reports.append(table_report(name, df, extras.get(name), key))
    if "roothotel_info" in sources and "province" in sources:
        unknown = sources["roothotel_info"].join(
            sources["province"].select(F.col("id").alias("province_id")), "province_id", "left_anti")
        reports.append(unknown.agg(F.count(F.lit(1)).alias("bad_rows")).select(
            F.lit("roothotel_info").alias("table_name"), F.lit("unknown_province").alias("rule"), "bad_rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def rejected_listings(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Listings that the cleaning drops, with the first rule they fail."""
    priced = prices.select(*LISTING_KEY).distinct().withColumn("_priced", F.lit(True))
    flagged = listings.select("id", *LISTING_KEY, "url", "address").join(priced, LISTING_KEY, "left")
    reason = (
        F.when(F.col("url").isNull() | (F.col("url") == ""), "bad_url")
        .when(F.col("address").isNull(), "no_address")
        .when(F.col("_priced").isNull(), "no_price")
    )
    flagged = flagged.withColumn("reason", reason)
    failed = flagged.filter(F.col("reason").isNotNull())
    # The smallest surviving id per natural key is a grouped minimum that
    # combines on the map side; joining it back marks the other survivors
    # without gathering all rows of a key in one task.
    survivors = flagged.filter(F.col("reason").isNull())
    first = survivors.groupBy(*LISTING_KEY).agg(F.min("id").alias("_first_id"))
    duplicates = survivors.join(first, LISTING_KEY, "inner").filter(
        F.col("id") > F.col("_first_id")).withColumn("reason", F.lit("duplicate"))
    cols = ["id", *LISTING_KEY, "reason"]
    return failed.select(*cols).unionByName(duplicates.select(*cols))


def rejected_hotels(offers: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Consolidated hotels that the coordinate repair drops, with the reason."""
    missing = F.lit(False)
    for c in COORDS:
        missing = missing | F.col(c).isNull()
    fixed = offers.select("id", *COORDS, missing.alias("_missing")).withColumn("latitude", repaired_latitude(cfg))
    reason = F.when(F.col("_missing"), "null_coordinate").when(~inside_box(cfg), "outside_box")
    return fixed.select("id", "longitude", "latitude", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def unmatched_listings(listings: DataFrame, bridge: DataFrame, cosine: DataFrame) -> DataFrame:
    """Cleaned listings that no accepted match links to an existing hotel."""
    loose = listings.join(bridge.select(*LISTING_KEY), LISTING_KEY, "left_anti")
    best = cosine.groupBy(*LISTING_KEY).agg(F.max("similar_point").alias("best_similar_point"))
    return loose.join(best, LISTING_KEY, "left").select(
        "hotel_id", *LISTING_KEY, "name_mapping", "best_similar_point")


def ambiguous_matches(cosine: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Listings with two or more candidates passing the acceptance rule."""
    passing = accepted_candidates(cosine, cfg)
    agg = passing.groupBy(*LISTING_KEY).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.countDistinct("hotel_id").alias("distinct_hotels"),
        F.max(F.struct("similar_point", (-F.col("id")).alias("neg_id"), "hotel_id")).alias("best"),
    )
    return agg.filter(F.col("candidates") >= 2).select(
        *LISTING_KEY, "candidates", "distinct_hotels", F.col("best.hotel_id").alias("accepted_id"))


def provider_coverage(raw_listings: DataFrame, listings: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per provider: listings, cleaned listings, matched listings, hotels covered, match rate."""
    offered = raw_listings.groupBy("domain_id").agg(F.countDistinct("domain_hotel_id").alias("listings"))
    cleaned = listings.groupBy("domain_id").agg(F.count(F.lit(1)).alias("clean"))
    matched = bridge.groupBy("domain_id").agg(
        F.count(F.lit(1)).alias("matched"), F.countDistinct("id").alias("hotels"))
    out = offered.join(cleaned, "domain_id", "left").join(matched, "domain_id", "left").na.fill(
        0, ["clean", "matched", "hotels"])
    rate = F.try_divide(F.col("matched").cast("double"), F.when(F.col("clean") != 0, F.col("clean")))
    return out.select("domain_id", "listings", "clean", "matched", "hotels", rate.alias("match_rate"))
