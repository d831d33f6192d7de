"""Flight delay reports over a flights fact table and an airports lookup.

Airports are matched on ``OriginAirportID = airport_id`` (and on the destination
where a report says so) and grouped by airport *name* as stored, so two airports
sharing a name form one group. Per-airport reports first aggregate flights per
airport id (or per id pair) on the map side, and only those few rows meet the
airports lookup; per-state reports join the broadcast lookup row by row and
aggregate by state. Either way a very busy airport never concentrates rows in
one task.

``setup_catalog`` registers the same reports as SQL views over external CSV
tables, for users who query through SQL.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.joins import maybe_broadcast
from lakeloom.operators.ranking import global_rank, top_k, top_n_per_group
from lakeloom.session import checkpoint_root, scratch_path
from lakeloom.sinks.files import write_quarantine
from lakeloom.sources.files import read_table

FLIGHT_COLUMNS = (
    "DayofMonth",
    "DayOfWeek",
    "Carrier",
    "OriginAirportID",
    "DestAirportID",
    "DepDelay",
    "ArrDelay",
    "FlightId",
)

FLIGHTS_DDL = (
    "DayofMonth INT, DayOfWeek INT, Carrier STRING, OriginAirportID INT, "
    "DestAirportID INT, DepDelay INT, ArrDelay INT, FlightId BIGINT"
)
AIRPORTS_DDL = "airport_id INT, city STRING, state STRING, name STRING"


def per_origin_frame(flights: DataFrame) -> DataFrame:
    """Partial statistics per origin airport id, mergeable across ids."""
    return flights.groupBy(F.col("OriginAirportID").alias("airport_id")).agg(
        F.max("DepDelay").alias("max_dep"),
        F.sum("DepDelay").alias("sum_dep"),
        F.count("DepDelay").alias("n_dep"),
        F.sum("ArrDelay").alias("sum_arr"),
        F.count("ArrDelay").alias("n_arr"),
        F.count("FlightId").alias("n_ids"),
    )


def _by_origin_name(flights: DataFrame, airports: DataFrame) -> DataFrame:
    per = per_origin_frame(flights)
    names = maybe_broadcast(airports.select("airport_id", F.col("name").alias("airport_name"), "state"))
    return per.join(names, "airport_id")


def _mean(total: str, count: str) -> Column:
    return F.when(F.sum(count) > 0, F.sum(total) / F.sum(count))


def max_depdelay_frame(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``airport_name, max_depdelay, rank``: largest departure delay per name."""
    per = _by_origin_name(flights, airports).groupBy("airport_name").agg(
        F.max("max_dep").alias("max_depdelay")
    )
    return global_rank(per, [F.desc_nulls_last("max_depdelay"), F.asc("airport_name")])


def max_depdelay_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest departure delay per origin airport name, largest first."""
    return max_depdelay_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def worst_delay_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The origin airport name with the largest departure delay (one row)."""
    flights, airports = read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports")
    per = _by_origin_name(flights, airports).groupBy("airport_name").agg(
        F.max("max_dep").alias("max_depdelay")
    )
    return top_k(per, [F.desc_nulls_last("max_depdelay"), F.asc("airport_name")], 1).select(
        "airport_name", "max_depdelay"
    )


def popular_airports_frame(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``airport_name, num_pickups, rank``: flights with an id per origin name."""
    per = _by_origin_name(flights, airports).groupBy("airport_name").agg(
        F.sum("n_ids").cast("long").alias("num_pickups")
    )
    return global_rank(per, [F.desc("num_pickups"), F.asc("airport_name")])


def popular_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per origin airport name, most first."""
    return popular_airports_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def popular_days_frame(flights: DataFrame, airports: DataFrame, city: str = "Port Calder") -> DataFrame:
    """``dayofweek, cnt_at_day, rank``: departures from airports of ``city``
    (exact, case-sensitive match) per day of week."""
    ids = maybe_broadcast(airports.where(F.col("city") == F.lit(city)).select("airport_id"))
    kept = flights.join(ids, flights.OriginAirportID == ids.airport_id, "left_semi")
    per = kept.groupBy(F.col("DayOfWeek").alias("dayofweek")).agg(F.count("FlightId").alias("cnt_at_day"))
    return global_rank(per, [F.desc("cnt_at_day"), F.asc("dayofweek")])


def popular_days_from(spark: SparkSession, data_dir: str, city: str = "Port Calder") -> DataFrame:
    """Departures from one city per day of week, most first."""
    return popular_days_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"), city)


def avg_delay_frame(flights: DataFrame, airports: DataFrame, worst_first: bool = False) -> DataFrame:
    """``airport_name, avg_depdelay, avg_arrdelay, rank`` per origin name.

    The default order is the original view's: departure delay ascending (nulls
    first), then arrival delay descending. ``worst_first`` ranks the largest
    departure delay first.
    """
    per = _by_origin_name(flights, airports).groupBy("airport_name").agg(
        _mean("sum_dep", "n_dep").alias("avg_depdelay"),
        _mean("sum_arr", "n_arr").alias("avg_arrdelay"),
    )
    first = F.desc_nulls_last("avg_depdelay") if worst_first else F.asc_nulls_first("avg_depdelay")
    return global_rank(per, [first, F.desc_nulls_last("avg_arrdelay"), F.asc("airport_name")])


def avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure and arrival delay per origin airport name, in the view's order."""
    return avg_delay_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def avg_delay_worst_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delays per origin airport name, largest departure delay first."""
    return avg_delay_frame(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"), worst_first=True
    )


def _per_route(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per (origin, destination) id pair with both ends matched: counts and
    delay sums, with both airports' name and state."""
    per = flights.groupBy(
        F.col("OriginAirportID").alias("origin_airport_id"), F.col("DestAirportID").alias("dest_airport_id")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("FlightId").alias("n_ids"),
        F.sum("ArrDelay").alias("sum_arr"),
        F.count("ArrDelay").alias("n_arr"),
    )
    look = maybe_broadcast(airports.select("airport_id", "name", "state"))
    o = look.select(
        F.col("airport_id").alias("o_id"), F.col("name").alias("origin_name"), F.col("state").alias("o_state")
    )
    d = look.select(
        F.col("airport_id").alias("d_id"), F.col("name").alias("dest_name"), F.col("state").alias("d_state")
    )
    return per.join(o, per.origin_airport_id == o.o_id).join(d, per.dest_airport_id == d.d_id)


def intra_state_frame(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``state, flights_cnt, rank``: flights with an id that start and end in one
    state. Both airport roles are broadcast and joined row by row, so each
    task's partial aggregate holds at most one row per state."""
    look = maybe_broadcast(airports.select("airport_id", "state"))
    o = look.select(F.col("airport_id").alias("o_id"), F.col("state").alias("o_state"))
    d = look.select(F.col("airport_id").alias("d_id"), F.col("state").alias("d_state"))
    kept = flights.select("OriginAirportID", "DestAirportID", "FlightId")
    matched = kept.join(o, kept.OriginAirportID == o.o_id).join(d, kept.DestAirportID == d.d_id)
    per = (
        matched.where(F.col("o_state") == F.col("d_state"))
        .groupBy(F.col("o_state").alias("state"))
        .agg(F.count("FlightId").alias("flights_cnt"))
    )
    return global_rank(per, [F.desc("flights_cnt"), F.asc("state")])


def intra_state_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that start and end in the same state, per state, most first."""
    return intra_state_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def flight_routes_frame(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per matched origin and destination pair."""
    return _per_route(flights, airports).select(
        "origin_airport_id",
        "dest_airport_id",
        "origin_name",
        "dest_name",
        F.col("n").alias("flights"),
        F.when(F.col("n_arr") > 0, F.col("sum_arr") / F.col("n_arr")).alias("mean_arrdelay"),
    )


def flight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight counts per origin and destination airport pair."""
    return flight_routes_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def carrier_stats_frame(flights: DataFrame) -> DataFrame:
    """Departure delay statistics per carrier code (trimmed, upper-cased)."""
    code = F.upper(F.regexp_replace(F.col("Carrier"), r"^\s+|\s+$", ""))
    return flights.groupBy(code.alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("DepDelay").isNull(), F.lit(1))).alias("cancelled"),
        F.avg("DepDelay").alias("avg_depdelay"),
        F.max("DepDelay").alias("max_depdelay"),
    )


def carrier_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay statistics per carrier."""
    return carrier_stats_frame(read_table(spark, data_dir, "flights"))


def carrier_route_frame(flights: DataFrame) -> DataFrame:
    """``carrier, origin_airport_id, dest_airport_id, flights, mean_arrdelay``:
    every row per normalised carrier and id pair, mean over known arrival delays."""
    code = F.upper(F.regexp_replace(F.col("Carrier"), r"^\s+|\s+$", ""))
    return flights.groupBy(
        code.alias("carrier"),
        F.col("OriginAirportID").alias("origin_airport_id"),
        F.col("DestAirportID").alias("dest_airport_id"),
    ).agg(F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("mean_arrdelay"))


def carrier_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier and origin-destination pair."""
    return carrier_route_frame(read_table(spark, data_dir, "flights"))


def state_departures_frame(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``state, departures, airports, rank`` per origin state."""
    per = _by_origin_name(flights, airports).groupBy("state").agg(
        F.sum("n_ids").cast("long").alias("departures"),
        F.countDistinct("airport_id").alias("airports"),
    )
    return global_rank(per, [F.desc("departures"), F.asc("state")])


def state_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per origin state, most first."""
    return state_departures_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def busiest_weekday_frame(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per matched origin airport, the day of week with the most departures
    (flights with an id), ties to the smaller day."""
    per = flights.groupBy(
        F.col("OriginAirportID").alias("airport_id"), F.col("DayOfWeek").alias("dayofweek")
    ).agg(F.count("FlightId").alias("departures"))
    names = maybe_broadcast(airports.select("airport_id", F.col("name").alias("airport_name")))
    matched = per.join(names, "airport_id")
    return top_n_per_group(matched, ["airport_id"], [F.desc("departures"), F.asc("dayofweek")], 1).select(
        "airport_id", "airport_name", "dayofweek", "departures"
    )


def busiest_weekday_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every origin airport, the day of week with the most departures."""
    return busiest_weekday_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def dedup_frame(flights: DataFrame) -> DataFrame:
    """Exact repeats removed (all columns equal, nulls equal to nulls)."""
    return flights.distinct()


def flights_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact repeats of flight rows."""
    return dedup_frame(read_table(spark, data_dir, "flights"))


def delay_percentiles_frame(flights: DataFrame, airports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``airport_name, delays, p50, p90, p99``: departure delays per origin airport name.

    Quantiles come from mergeable summaries, one per name and task; a value's rank is off by
    at most the group's size divided by ``accuracy``.
    """
    names = maybe_broadcast(airports.select(F.col("airport_id").alias("OriginAirportID"), F.col("name").alias("airport_name")))
    found = flights.select("OriginAirportID", "DepDelay").join(names, "OriginAirportID").groupBy("airport_name").agg(
        F.count("DepDelay").alias("delays"), F.percentile_approx("DepDelay", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return found.select("airport_name", "delays", *[F.col("q")[i].alias(p) for i, p in enumerate(("p50", "p90", "p99"))])


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of departure delay per origin airport name."""
    return delay_percentiles_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


def flights_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any n rows of the flights table."""
    return read_table(spark, data_dir, "flights").limit(n)


def quarantine_frame(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight row with ``reason``: 'unknown_origin', 'unknown_destination',
    'missing_flight_id' (first that applies) or null for a usable row."""
    ids = maybe_broadcast(airports.select("airport_id").distinct())
    o = ids.select(F.col("airport_id").alias("_o"))
    d = ids.select(F.col("airport_id").alias("_d"))
    tagged = flights.join(o, flights.OriginAirportID == o._o, "left").join(d, flights.DestAirportID == d._d, "left")
    reason = (
        F.when(F.col("_o").isNull(), F.lit("unknown_origin"))
        .when(F.col("_d").isNull(), F.lit("unknown_destination"))
        .when(F.col("FlightId").isNull(), F.lit("missing_flight_id"))
    )
    return tagged.select(*FLIGHT_COLUMNS, reason.alias("reason"))


def flights_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write failing flight rows with their reason to ``<out>/outcome=quarantined``
    and the rest to ``<out>/outcome=clean`` in one pass; return the failing rows."""
    out = output_path or scratch_path(spark, "flights_quarantine")
    tagged = quarantine_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))
    return write_quarantine(tagged, out).select(*FLIGHT_COLUMNS, "reason")


# ---------------------------------------------------------------- SQL catalog

VIEW_QUERIES = {
    "max_depdelay_airports": """
        SELECT ap.name AS airport_name, max(f.DepDelay) AS max_depdelay,
               CAST(row_number() OVER (ORDER BY max(f.DepDelay) DESC NULLS LAST, ap.name) AS INT) AS rank
        FROM {db}.flights f JOIN {db}.airports ap ON f.OriginAirportID = ap.airport_id
        GROUP BY ap.name""",
    "popular_airports": """
        SELECT ap.name AS airport_name, count(f.FlightId) AS num_pickups,
               CAST(row_number() OVER (ORDER BY count(f.FlightId) DESC, ap.name) AS INT) AS rank
        FROM {db}.flights f JOIN {db}.airports ap ON f.OriginAirportID = ap.airport_id
        GROUP BY ap.name""",
    "popular_days_from": """
        SELECT f.DayOfWeek AS dayofweek, count(f.FlightId) AS cnt_at_day,
               CAST(row_number() OVER (ORDER BY count(f.FlightId) DESC, f.DayOfWeek) AS INT) AS rank
        FROM {db}.flights f JOIN {db}.airports ap ON f.OriginAirportID = ap.airport_id
        WHERE ap.city = {city}
        GROUP BY f.DayOfWeek""",
    "avg_delay": """
        SELECT ap.name AS airport_name, avg(f.DepDelay) AS avg_depdelay, avg(f.ArrDelay) AS avg_arrdelay,
               CAST(row_number() OVER (ORDER BY avg(f.DepDelay) ASC NULLS FIRST,
                                       avg(f.ArrDelay) DESC NULLS LAST, ap.name) AS INT) AS rank
        FROM {db}.flights f JOIN {db}.airports ap ON f.OriginAirportID = ap.airport_id
        GROUP BY ap.name""",
    "intra_state_flights": """
        SELECT o.state AS state, count(f.FlightId) AS flights_cnt,
               CAST(row_number() OVER (ORDER BY count(f.FlightId) DESC, o.state) AS INT) AS rank
        FROM {db}.flights f
        JOIN {db}.airports o ON f.OriginAirportID = o.airport_id
        JOIN {db}.airports d ON f.DestAirportID = d.airport_id
        WHERE o.state = d.state
        GROUP BY o.state""",
}


def _table_location(spark: SparkSession, qualified: str) -> str | None:
    """Location of an existing table, or None when the table does not exist."""
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def _same_path(a: str, b: str) -> bool:
    return urlparse(a).path.rstrip("/") == urlparse(b).path.rstrip("/")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def setup_catalog(
    spark: SparkSession,
    flights_csv_path: str,
    airports_csv_path: str,
    database: str = "flights_db",
    city: str = "Port Calder",
) -> DataFrame:
    """Create ``database`` with external CSV tables ``flights`` and ``airports``
    over existing folders (header lines skipped, data left in place) and the five
    report views; return ``object_name, object_kind, row_count`` per object.

    Tables are created when missing (or re-pointed when they cover another
    folder) and views are replaced, so a rerun changes nothing. The views rank
    small per-airport aggregates.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, ddl, path in (
        ("flights", FLIGHTS_DDL, flights_csv_path),
        ("airports", AIRPORTS_DDL, airports_csv_path),
    ):
        current = _table_location(spark, f"{database}.{name}")
        if current is not None and _same_path(current, path):
            continue
        if current is not None:
            # An external table over another folder: only its definition is
            # dropped, the files stay where they are.
            spark.sql(f"DROP TABLE {database}.{name}")
        spark.sql(
            f"CREATE TABLE {database}.{name} ({ddl}) USING csv "
            f"OPTIONS (header 'true', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
            f"LOCATION {_sql_string(path)}"
        )
    for view, query in VIEW_QUERIES.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{view} AS "
            + query.format(db=database, city=_sql_string(city))
        )
    objects = [("flights", "table"), ("airports", "table")] + [(v, "view") for v in VIEW_QUERIES]
    counts = [
        spark.table(f"{database}.{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("object_name"), F.lit(kind).alias("object_kind"), "row_count")
        for name, kind in objects
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


# ---------------------------------------------------------------- importance

# Share of an airport's importance that goes on along its departures.
DAMPING = 0.85
# Rounds in one plan; after them the weights are checkpointed, scaled and compared.
ROUNDS_PER_PLAN = 2


def importance_frame(flights: DataFrame, airports: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """``airport_id, airport_name, importance``: how central each airport is in the network.

    An airport passes its importance on to where its flights go, in equal parts per flight.
    ``DAMPING`` of what arrives counts, the rest is dealt evenly to all airports, and so is all
    of airports without departures. The importances sum to 1, each within ``tolerance`` of the
    exact value, relative to it.

    Dealing evenly scales all weights alike. So weights solve ``w = 1 + DAMPING * arriving``
    and are scaled to the sum of 1 at the end. A round brings them closer to the solution by the
    factor ``DAMPING`` at least, so the change of the last round bounds the error that is left.
    What all weights have too little of in common would take longest. It is known from their sum,
    so they are scaled by it between rounds, after which few are needed. Flights are counted per route before anything else, so rounds work on routes only.
    """
    checkpoint_root(flights.sparkSession)
    known = airports.select("airport_id").distinct()
    ends = [maybe_broadcast(known.withColumnRenamed("airport_id", name)) for name in ("OriginAirportID", "DestAirportID")]
    routes = flights.groupBy("OriginAirportID", "DestAirportID").agg(F.count(F.lit(1)).alias("flights"))
    for end in ends:
        routes = routes.join(end, end.columns)
    departures = routes.groupBy("OriginAirportID").agg(F.sum("flights").alias("departures"))
    shares = routes.join(departures, "OriginAirportID").select(
        F.col("OriginAirportID").alias("origin"), F.col("DestAirportID").alias("airport_id"),
        (F.col("flights") / F.col("departures")).alias("share"),
    ).checkpoint()

    weights = known.select("airport_id", F.lit(1.0).alias("weight"), F.lit(1.0).alias("before"))
    # Weights are 1 or more, so this also bounds the relative error, once more for their sum.
    enough = tolerance * (1 - DAMPING) / DAMPING / 2
    change = None
    while change is None or change > enough:
        for _ in range(ROUNDS_PER_PLAN):
            passed_on = weights.select(F.col("airport_id").alias("origin"), "weight")
            arriving = shares.join(passed_on, "origin").groupBy("airport_id").agg(F.sum(F.col("share") * F.col("weight")).alias("sum"))
            weights = weights.join(arriving, "airport_id", "left").select(
                "airport_id", (1 + DAMPING * F.coalesce("sum", F.lit(0.0))).alias("weight"), F.col("weight").alias("before")
            )
        weights = weights.checkpoint()
        size, total, before = weights.agg(F.count(F.lit(1)), F.sum("weight"), F.sum("before")).first()
        if not size:
            break
        # Scaled by this, the weights before the last round would have kept their sum in it.
        scale = size / (before - total + size)
        weights = weights.select(
            "airport_id", (1 + scale * (F.col("weight") - 1)).alias("weight"), (scale * F.col("before")).alias("before")
        )
        change, total = weights.agg(F.sum(F.abs(F.col("weight") - F.col("before"))), F.sum("weight")).first()
    return airports.join(weights, "airport_id").select(
        "airport_id", F.col("name").alias("airport_name"), (F.col("weight") / F.lit(total)).alias("importance")
    )


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each airport is, weighing arrivals by the importance of where they come from."""
    return importance_frame(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))
