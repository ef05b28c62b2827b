"""Geography: zip-prefix centroids from raw points, and freight by shipping distance.

Raw geolocation holds many points per zip prefix, exact repeats and a few
points far outside the country. Centroids reduce it to one position per
prefix; distances between seller and customer prefixes then explain
freight and delivery time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import number_text
from starmart.operators.joins import join_salted
from starmart.operators.measures import final_avg, final_sum, sum_parts
from starmart.plans.analytics import delivered_rows

# Bounding box of the marketplace's country (Brazil), in degrees: points
# outside it are position errors.
LAT_MIN, LAT_MAX = -34.0, 6.0
LNG_MIN, LNG_MAX = -74.0, -34.0

# A zip prefix is five digits, so there are at most 100,000 centroids: a
# table of that size may be replicated to every executor.
ZIP_PREFIX_PATTERN = r"^[0-9]{5}\z"

EARTH_RADIUS_KM = 6371.0088

# Upper bounds (km) of the distance bands; the last band is open-ended.
DISTANCE_BANDS_KM = (100, 300, 700, 1500)


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One mean position per five-digit zip prefix, from points inside the country.

    Returns ``zip_code_prefix``, ``latitude``, ``longitude`` and ``points``
    (the points used, repeats included). Means are exact decimal sums, so
    they do not depend on partitioning; a prefix held by a third of all
    points is combined map-side like any other.
    """
    lat = number_text("geolocation_lat")
    lng = number_text("geolocation_lng")
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), lat.alias("lat"), lng.alias("lng")
    ).filter(
        F.col("zip_code_prefix").rlike(ZIP_PREFIX_PATTERN)
        & F.col("lat").between(LAT_MIN, LAT_MAX)
        & F.col("lng").between(LNG_MIN, LNG_MAX)
    )
    g = points.groupBy("zip_code_prefix").agg(
        F.count("*").alias("points"), *sum_parts("lat", "a"), *sum_parts("lng", "o")
    )
    return g.select(
        "zip_code_prefix",
        final_avg("a").alias("latitude"),
        final_avg("o").alias("longitude"),
        "points",
    )


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance in km between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def distance_band(km) -> F.Column:
    """Label of the distance band holding ``km`` ('0-100', ..., '1500+')."""
    label = None
    lower = 0
    for upper in DISTANCE_BANDS_KM:
        cond = km < upper
        text = F.lit(f"{lower}-{upper}")
        label = F.when(cond, text) if label is None else label.when(cond, text)
        lower = upper
    return label.otherwise(F.lit(f"{lower}+"))


def freight_by_distance(
    fact: DataFrame,
    dim_seller: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Freight, weight and delivery time of delivered items by seller-to-customer distance band.

    Uses delivered items with a freight value whose seller and customer zip
    prefixes both have a centroid. Per band: ``item_rows``, ``avg_freight``,
    ``freight_per_kg`` (freight total over the weight of items with a known
    positive weight) and ``avg_delivery_days``. Sorted by distance.
    """
    rows = delivered_rows(fact).filter(F.col("freight_value").isNotNull())
    # Bounded by the number of five-digit prefixes: safe to replicate.
    pos = F.broadcast(centroids.select("zip_code_prefix", "latitude", "longitude"))
    sellers = dim_seller.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")).join(
        pos, "zip_code_prefix"
    ).select("seller_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    customers = dim_customer.select(
        "customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")
    ).join(pos, "zip_code_prefix").select(
        "customer_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng")
    )
    weights = dim_product.select(
        "product_id", F.when(F.col("product_weight_g") > 0, F.col("product_weight_g") / 1000.0).alias("kg")
    )
    placed = join_salted(rows.join(customers, "customer_id"), sellers, "seller_id", spread_by="order_id").join(weights, "product_id", "left")
    km = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    banded = placed.select(
        distance_band(km).alias("distance_band"),
        km.alias("_km"),
        "freight_value",
        "delivery_days",
        "kg",
        F.when(F.col("kg").isNotNull(), F.col("freight_value")).alias("weighed_freight"),
    )
    g = banded.groupBy("distance_band").agg(
        F.count("*").alias("item_rows"),
        F.min("_km").alias("_order"),
        *sum_parts("freight_value", "f"),
        *sum_parts("weighed_freight", "w"),
        *sum_parts("kg", "k"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )
    return g.select(
        "distance_band",
        "item_rows",
        final_avg("f").alias("avg_freight"),
        (final_sum("w") / final_sum("k")).alias("freight_per_kg"),
        "avg_delivery_days",
        "_order",
    ).orderBy("_order").drop("_order")

