"""User profile history. ``users`` is the cleaned initial snapshot and ``updates`` its change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from playtally.functions.viewing import fill_unknown
from playtally.operators.frames import union_all
from playtally.operators.frequent import find_hot_keys
from playtally.operators.joins import weighed_lookup
from playtally.operators.timeline import Timeline
from playtally.plans.cleaning import drop_null_timestamps
from playtally.plans.dimensions import count_listings
from playtally.plans.marts import with_popularity
from playtally.schemas import Inputs


def get_latest_changes(updates: DataFrame, key: str = "user_id") -> DataFrame:
    """Return the latest change per key by ``changed_at``, breaking ties by highest ``update_id``."""
    change = struct(*(name for name in updates.columns if name != key))
    return (
        updates.groupBy(key)
        .agg(max_by(change, struct("changed_at", "update_id")).alias("change"))
        .select(key, "change.*")
    )


def build_country_states(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one country record per user and effective timestamp (``since``).

    ``since`` is null for the initial snapshot, and ``country`` is null for a deleted account.
    """
    initial_states = (
        users.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("country").alias("country"))
    )
    country = when(~col("deleted"), fill_unknown("country"))
    updated_states = updates.groupBy("user_id", col("changed_at").alias("since")).agg(
        max_by(country, "update_id").alias("country")
    )
    return union_all([initial_states, updated_states])


def build_country_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per continuous period a user had one country.

    ``valid_from`` is null for the initial snapshot. ``valid_to`` is exclusive, and null for the
    current version.
    """
    timeline = Timeline("user_id", "since", hot=find_hot_keys(updates, "user_id"))
    # Wrap the country in a struct so that a deleted account's null is not skipped.
    states = timeline.with_previous(
        build_country_states(users, updates), "before", struct("country")
    )
    country_changes = states.filter(
        ~col("country").eqNullSafe(col("before.country"))
    ).drop("before")

    is_account_open = col("country").isNotNull()
    periods = timeline.with_total_before(
        country_changes, "earlier", is_account_open.cast("int")
    )
    return (
        timeline.with_next(periods, "valid_to", col("since"))
        .filter(is_account_open)
        .select(
            "user_id",
            (col("earlier") + 1).cast("int").alias("version"),
            "country",
            col("since").alias("valid_from"),
            "valid_to",
        )
    )


def genre_trends_at_viewing_time(inputs: Inputs, updates: DataFrame) -> DataFrame:
    """Compute genre shares by each viewer's country as of the viewing time.

    Viewings and country changes are unioned into one timeline per user, with changes ordered first
    on equal timestamps. Cost scales with the sum of their row counts, rather than with the product
    as in a range join.
    """
    viewings = drop_null_timestamps(inputs.watch_logs).select(
        "user_id",
        "movie_id",
        col("timestamp").alias("since"),
        lit(True).alias("is_viewing"),
    )
    states = build_country_states(inputs.users, updates).withColumn(
        "is_viewing", lit(False)
    )
    event_user_ids = viewings.select("user_id").union(updates.select("user_id"))
    timeline = Timeline(
        "user_id",
        "since",
        ties=["is_viewing"],
        hot=find_hot_keys(event_user_ids, "user_id"),
    )

    events = union_all([timeline.fold_copies(viewings, "views"), states])
    state = when(~col("is_viewing"), struct("country"))
    return with_popularity(
        timeline.with_previous(events, "state", state)
        .filter(col("is_viewing") & col("state.country").isNotNull())
        .groupBy(col("state.country").alias("country"), "movie_id")
        .agg(F.sum("views").alias("views"))
        .join(weighed_lookup(count_listings(inputs.movies, "genre")), "movie_id")
        .groupBy("country", "genre")
        .agg(F.sum(col("views") * col("listings")).alias("watch_count"))
    )
