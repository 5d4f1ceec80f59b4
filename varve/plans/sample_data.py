"""Synthetic users for populating a test source table. Values are deterministic given the seed and item number."""

import random
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_add,
    element_at,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from varve.functions.typed_items import encode_item
from varve.plans.entity import USERS
from varve.plans.write_requests import ITEMS_PER_REQUEST, request_body

# Value domains for sample users; all ranges are inclusive.
USER_IDS = (101, 200)
START_DATES = (date(2020, 1, 1), date(2025, 10, 1))
PARTNER_IDS = (2000, 2005)
PROGRAM_IDS = (90, 110)
CLIENT_NAMES = ("aws", "azure", "gcp", "ali cloud", "oracle cloud")


def sample_users(
    spark: SparkSession, count: int, user_ids: tuple[int, int], seed: int = 0
) -> DataFrame:
    """Generate ``count`` users, numbered by ``item_no``, with distinct ids sampled uniformly from ``user_ids``.

    No Spark shuffle or sort is needed, and the result does not depend on partitioning.

    Raises:
        ValueError: If the ``user_ids`` range has fewer than ``count`` ids.
    """
    min_id, max_id = user_ids
    id_count = max_id - min_id + 1
    if not 0 <= count <= id_count:
        raise ValueError(f"cannot draw {count} distinct ids from {min_id} to {max_id}")

    def randint(name: str, low: int, high: int) -> Column:
        return (
            pmod(xxhash64(lit(seed), lit(name), "item_no"), high - low + 1) + low
        ).cast("int")

    first_day, last_day = START_DATES
    start_date = date_add(
        lit(first_day), randint("program_start_date", 0, (last_day - first_day).days)
    )
    return (
        spark.range(count)
        .toDF("item_no")
        .select(
            "item_no",
            expr(f"item_no div {ITEMS_PER_REQUEST}").alias("request_no"),
            (_permute(col("item_no"), max(1, id_count), seed) + min_id)
            .cast("string")
            .alias("user_id"),
            start_date.cast("string").alias("program_start_date"),
            randint("partner_id", *PARTNER_IDS).cast("string").alias("partner_id"),
            randint("program_id", *PROGRAM_IDS).cast("string").alias("program_id"),
            element_at(
                lit(list(CLIENT_NAMES)), randint("client_name", 1, len(CLIENT_NAMES))
            ).alias("client_name"),
            (randint("test_status", 0, 1) == 1).alias("test_status"),
        )
    )


def sample_requests(users: DataFrame) -> DataFrame:
    """Build one request ``body`` per ``request_no`` from the sample users."""
    type_tags = {
        **dict.fromkeys([USERS.key, *USERS.attribute_names], "S"),
        "test_status": "BOOL",
    }
    sorted_items = sort_array(
        collect_list(struct("item_no", encode_item(type_tags).alias("item")))
    )
    return users.groupBy("request_no").agg(
        request_body(USERS.name, sorted_items["item"]).alias("body")
    )


def _permute(index: Column, size: int, seed: int) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 .. size-1.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the values using a
    random pivot, and a hash bit shared by each pair decides whether its values are swapped.
    """
    rng = random.Random(seed)
    pivots = lit([rng.randrange(size) for _ in range(16 + 2 * size.bit_length())]).cast(
        "array<bigint>"
    )

    def apply_round(value: Column, round_no: Column) -> Column:
        partner = pmod(element_at(pivots, round_no) - value, lit(size))
        return when(
            xxhash64(lit(seed), round_no, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return aggregate(sequence(lit(1), F.size(pivots)), index, apply_round)
