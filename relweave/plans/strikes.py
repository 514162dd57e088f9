"""Bird-strike load: raw CSV text rows to a star schema, then the incident queries.

Raw rows (``strike_reports``) carry every value as CSV text plus ``line_no``,
the row's position in its delivery. The load

1. checks each row (required values, a numeric rid, the warning flag, the sky
   condition) and tags the first rule it breaks;
2. keeps, per rid, the passing row with the lowest ``line_no``;
3. builds the airport dimension from those rows, before the military purge,
   so airports used only by military flights stay;
4. codes the incidents (date, flight phase, sky condition, warning flag),
   attaches airport ids and removes military flights;
5. returns every row it does not turn into an incident with its reason.

All steps are set-based: one window over rid for the repeats, one partial
aggregate per airport, and an equi-join from incidents to airports (adaptive
execution splits the hot airport's partition if the join shuffles).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relweave.functions.text import digits_only, first_token, parse_mdy, trim_space
from relweave.operators.changes import delete_where
from relweave.operators.dedupe import first_by
from relweave.operators.sequence import number_rows
from relweave.operators.snapshots import SnapshotTable
from relweave.session import materialize, work_dir
from relweave.sources.csv import read_strike_csv
from relweave.sources.tables import Tables

# The ten CSV columns the load uses.
LOAD_COLUMNS = ["rid", "aircraft", "airport", "flight_date", "airline", "origin", "flight_phase",
                "sky_conditions", "pilot_warned_flag", "altitude_ft"]

# Sky-condition lookup: id and name.
SKY_CONDITIONS = [(1, "No Cloud"), (2, "Some Cloud"), (3, "Overcast")]

# Raw flight phases and the phase group they load as; anything else is 'unknown'.
PHASE_GROUPS = {"Landing Roll": "landing", "Approach": "landing", "Climb": "takeoff",
                "Take-off run": "takeoff", "Descent": "inflight"}
PHASE_DOMAIN = ["takeoff", "landing", "inflight", "unknown"]

WARNING_FLAGS = ["Y", "N"]
MISSING_TEXT = "NA"
MILITARY = "military"

INCIDENT_COLUMNS = ["rid", "date", "origin", "airline", "aircraft", "flightPhase", "altitude",
                    "conditions", "warning"]
AIRPORT_COLUMNS = ["aid", "airportName", "state", "airportCode"]


def flight_phase_group(col: Column) -> Column:
    """Raw phase (exact, case-sensitive) to its group; everything else, null included, is 'unknown'."""
    expr = F.lit("unknown")
    for raw, group in reversed(list(PHASE_GROUPS.items())):
        expr = F.when(col == raw, F.lit(group)).otherwise(expr)
    return F.when(col.isNull(), F.lit("unknown")).otherwise(expr)


def sky_condition_id(col: Column) -> Column:
    """Sky-condition name (exact) to its id; null for anything else."""
    expr = F.lit(None).cast("int")
    for cid, name in reversed(SKY_CONDITIONS):
        expr = F.when(col == name, F.lit(cid)).otherwise(expr)
    return expr


def is_military(airline: Column) -> Column:
    return F.lower(airline) == MILITARY


def conditions_table(spark: SparkSession) -> DataFrame:
    """The sky-condition lookup table."""
    return spark.createDataFrame([(c, n, "") for c, n in SKY_CONDITIONS],
                                 "cid int, condition_name string, explanation string")


def airport_key(name: Column, state: Column) -> list[Column]:
    """Airport identity: name and state compared ignoring case (no trimming, no accent folding)."""
    return [F.lower(name), F.lower(state)]


def check_reports(raw: DataFrame) -> DataFrame:
    """Raw rows with ``rid_num`` (the numeric rid) and ``reason``, the first row rule broken (or null)."""
    missing = F.lit(False)
    for c in LOAD_COLUMNS:
        missing = missing | F.col(c).isNull() | (F.col(c) == MISSING_TEXT)
    rid_text = trim_space(F.col("rid"))
    rid_num = F.when(digits_only(rid_text), rid_text.try_cast("long"))
    reason = (F.when(missing, "missing")
              .when(rid_num.isNull(), "bad_rid")
              .when(~F.col("pilot_warned_flag").isin(WARNING_FLAGS), "bad_flag")
              .when(sky_condition_id(F.col("sky_conditions")).isNull(), "bad_sky"))
    return raw.withColumn("rid_num", rid_num).withColumn("reason", reason)


def first_rows_per_rid(checked: DataFrame) -> DataFrame:
    """Passing rows flagged ``first`` when they hold the lowest ``line_no`` of their rid.

    The lowest line per rid is a partial aggregate joined back on rid, so a rid
    repeated on a large share of the rows is combined on the map side, and
    adaptive execution splits its join partition.
    """
    passing = checked.filter(F.col("reason").isNull())
    firsts = passing.groupBy("rid_num").agg(F.min("line_no").alias("_first_line"))
    return (passing.join(firsts, "rid_num")
            .withColumn("first", F.col("line_no") == F.col("_first_line")).drop("_first_line"))


def build_airports(kept: DataFrame, start: int | Column = 1) -> DataFrame:
    """One row per airport (name, state ignoring case): spelling of its smallest rid, dense ids by that rid."""
    firsts = first_by(kept, airport_key(F.col("airport"), F.col("origin")), ["rid_num"],
                      keep=["rid_num", "airport", "origin"])
    numbered = number_rows(firsts, ["rid_num"], "aid", start=start)
    return numbered.select("aid", F.col("airport").alias("airportName"), F.col("origin").alias("state"),
                           F.lit(None).cast("string").alias("airportCode"), F.col("rid_num").alias("first_rid"))


def with_airport_ids(rows: DataFrame, airports: DataFrame, name: str, state: str) -> DataFrame:
    """Attach ``aid`` by the case-insensitive airport key."""
    keys = airports.select(F.lower("airportName").alias("_an"), F.lower("state").alias("_as"), "aid")
    cond = (F.lower(F.col(name)).eqNullSafe(F.col("_an"))) & (F.lower(F.col(state)).eqNullSafe(F.col("_as")))
    return rows.join(keys, cond, "left").drop("_an", "_as")


def code_incidents(rows: DataFrame, rid: str = "rid_num", also: Sequence[str] = ()) -> DataFrame:
    """Coded incident columns (date, phase group, condition id, warning flag) from raw text columns, and ``also``."""
    return rows.select(
        F.col(rid).cast("long").alias("rid"),
        parse_mdy(first_token(F.col("flight_date"))).alias("date"),
        F.col("aid").cast("long").alias("origin"),
        "airline", "aircraft",
        flight_phase_group(F.col("flight_phase")).alias("flightPhase"),
        F.col("altitude_ft").alias("altitude"),
        sky_condition_id(F.col("sky_conditions")).alias("conditions"),
        (F.col("pilot_warned_flag") == "Y").alias("warning"), *also)


@dataclass
class StrikeLoad:
    """The tables one strike load produces."""

    conditions: DataFrame
    airports: DataFrame
    incidents: DataFrame
    rejects: DataFrame

    def materialized(self) -> "StrikeLoad":
        """The same load with airports and incidents checkpointed, for jobs that read them repeatedly."""
        return StrikeLoad(self.conditions, materialize(self.airports), materialize(self.incidents), self.rejects)


def rejected_reports(checked: DataFrame, ranked: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """``line_no, rid, reason`` (and ``also``) of every row that is no incident; needs no airports."""
    later = F.when(~F.col("first"), "duplicate_rid").when(is_military(F.col("airline")), "military")
    return checked.filter(F.col("reason").isNotNull()).select("line_no", "rid", "reason", *also).unionByName(
        ranked.select("line_no", "rid", later.alias("reason"), *also).filter(F.col("reason").isNotNull()))


def incidents_without_airports(raw: DataFrame) -> DataFrame:
    """The loaded incidents with a null ``origin``, for queries that don't look at airports."""
    kept = first_rows_per_rid(check_reports(raw)).filter("first")
    return code_incidents(delete_where(kept, is_military(F.col("airline"))).withColumn("aid", F.lit(None)))


def load_strikes(raw: DataFrame, also: Sequence[str] = ()) -> StrikeLoad:
    """Run the strike load over raw rows (see the module docstring).

    The ranked rows are staged once and all tables are built from them.
    Incidents and rejects keep the columns ``also`` of their raw rows.
    """
    checked = check_reports(raw)
    ranked = materialize(first_rows_per_rid(checked).select("line_no", "rid_num", "first", *LOAD_COLUMNS, *also))
    kept = ranked.filter("first")
    airports = build_airports(kept)
    survivors = delete_where(kept, is_military(F.col("airline")))
    incidents = code_incidents(with_airport_ids(survivors, airports, "airport", "origin"), also=also)
    return StrikeLoad(conditions_table(raw.sparkSession), airports.select(*AIRPORT_COLUMNS), incidents,
                      rejected_reports(checked, ranked, also))


def load_strike_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Load strike CSV files, taken by name, and return the incidents as written.

    Incidents and rejects name their file and their record in it. A file
    delivered again adds nothing, since its rids are already there.
    """
    table = SnapshotTable(spark, work_dir(spark, "strike-files"))
    load = load_strikes(read_strike_csv(spark, paths), also=["file_name", "record_no"])
    return table.read("incidents", write_strike_load(load, table))


def write_strike_load(load: StrikeLoad, table: SnapshotTable) -> int:
    """Write lookup, airports (built before the purge), incidents and rejects as one commit."""
    return table.commit_many({"conditions": load.conditions, "airports": load.airports,
                              "incidents": load.incidents, "rejects": load.rejects})


# --- queries over the loaded incidents --------------------------------------------------

def top_airlines(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airlines (grouped ignoring case, spelled as on their smallest rid) with most incidents."""
    groups = (incidents.groupBy(F.lower("airline").alias("_key"))
              .agg(F.min(F.struct("rid", "airline"))["airline"].alias("airline"),
                   F.count(F.lit(1)).alias("num_incidents")))
    return groups.orderBy(F.col("num_incidents").desc(), F.col("_key").asc()).limit(k).select("airline", "num_incidents")


def above_average_phases(incidents: DataFrame) -> DataFrame:
    """Phases with strictly more incidents than the mean over the phases that occur."""
    counts = incidents.groupBy("flightPhase").agg(F.count(F.lit(1)).alias("num_incidents"))
    mean = counts.agg(F.avg("num_incidents")).scalar()
    return counts.filter(F.col("num_incidents") > mean)


def peak_months(incidents: DataFrame) -> DataFrame:
    """Calendar months (all years together) tied for the most incidents."""
    counts = (incidents.filter(F.col("date").isNotNull())
              .groupBy(F.month("date").alias("month")).agg(F.count(F.lit(1)).alias("num_incidents")))
    top = counts.agg(F.max("num_incidents")).scalar()
    return counts.filter(F.col("num_incidents") == top)


def incidents_per_year(incidents: DataFrame, lo: int = 2005, hi: int = 2011) -> DataFrame:
    """Incidents per year in ``lo..hi``, ascending; the year filter is a date range, so it can be pushed down."""
    in_range = incidents.filter((F.col("date") >= F.lit(f"{lo:04d}-01-01").cast("date"))
                                & (F.col("date") < F.lit(f"{hi + 1:04d}-01-01").cast("date")))
    return (in_range.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("num_incidents"))
            .orderBy("year"))


def altitude_feet(col: Column) -> Column:
    """Altitude text with thousands separators removed, as an integer; null when not an integer."""
    return F.regexp_replace(col, ",", "").try_cast("long")


def approx_altitude_quantiles(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per phase: exact count and approximate median and 90th percentile of altitude in feet.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    n / ``accuracy``) and merges summaries across tasks.
    """
    feet = incidents.select("flightPhase", altitude_feet(F.col("altitude")).alias("feet")).filter(F.col("feet").isNotNull())
    return (feet.groupBy("flightPhase")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("feet", 0.5, accuracy).cast("long").alias("p50"),
                 F.percentile_approx("feet", 0.9, accuracy).cast("long").alias("p90")))


def approx_top_airports(incidents: DataFrame, airports: DataFrame, share: float = 0.02) -> DataFrame:
    """Airports with at least ``share`` of all incidents.

    Counts per airport are a partial aggregate (one small row per airport and
    task), so they are exact and cheap even with a hot airport; the threshold
    is a scalar subquery over the same counts.
    """
    counts = incidents.groupBy("origin").agg(F.count(F.lit(1)).alias("est_incidents"))
    total = counts.agg(F.sum("est_incidents")).scalar()
    heavy = counts.filter(F.col("est_incidents") >= total * F.lit(share))
    return (heavy.join(airports.select(F.col("aid").alias("origin"), "airportName", "state"), "origin")
            .select(F.col("origin").alias("aid"), "airportName", "state", "est_incidents"))


def rid_conflicts(raw: DataFrame) -> DataFrame:
    """Numeric rids on two or more raw rows: rows, distinct versions (ignoring line_no), first line."""
    rid_text = trim_space(F.col("rid"))
    numeric = raw.filter(digits_only(rid_text)).withColumn("rid_num", rid_text.try_cast("long"))
    value_cols = [c for c in raw.columns if c != "line_no"]
    repeated = numeric.groupBy("rid_num").count().filter("count > 1").select("rid_num")
    numeric = numeric.join(repeated, "rid_num", "left_semi")
    versions = numeric.groupBy("rid_num", *value_cols).agg(F.count(F.lit(1)).alias("_n"),
                                                          F.min("line_no").alias("_first"))
    return (versions.groupBy(F.col("rid_num").alias("rid"))
            .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 F.min("_first").alias("first_line_no"))
            .filter(F.col("n_rows") >= 2))


# --- jobs -------------------------------------------------------------------------------

def strike_load_job(spark: SparkSession, base: str) -> StrikeLoad:
    return load_strikes(Tables(spark, base).strike_reports)


def load_strike_incidents_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the strike tables into a new snapshot and return the written incidents."""
    table = SnapshotTable(spark, work_dir(spark, "strikes"))
    version = write_strike_load(strike_load_job(spark, base), table)
    return table.read("incidents", version)


def strike_airports_job(spark: SparkSession, base: str) -> DataFrame:
    return strike_load_job(spark, base).airports


def strike_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    checked = check_reports(Tables(spark, base).strike_reports)
    return rejected_reports(checked, first_rows_per_rid(checked))


def top_airlines_job(spark: SparkSession, base: str) -> DataFrame:
    return top_airlines(incidents_without_airports(Tables(spark, base).strike_reports))


def above_average_phases_job(spark: SparkSession, base: str) -> DataFrame:
    return above_average_phases(incidents_without_airports(Tables(spark, base).strike_reports))


def peak_months_job(spark: SparkSession, base: str) -> DataFrame:
    return peak_months(incidents_without_airports(Tables(spark, base).strike_reports))


def incidents_per_year_job(spark: SparkSession, base: str) -> DataFrame:
    return incidents_per_year(incidents_without_airports(Tables(spark, base).strike_reports))


def approx_altitude_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_altitude_quantiles(incidents_without_airports(Tables(spark, base).strike_reports))


def approx_top_airports_job(spark: SparkSession, base: str) -> DataFrame:
    load = strike_load_job(spark, base)
    return approx_top_airports(load.incidents, load.airports)


def strike_rid_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return rid_conflicts(Tables(spark, base).strike_reports)


# --- the same results in plain SQL ---------------------------------------------------------

_MISSING_SQL = " OR ".join(f"{c} IS NULL OR {c} = 'NA'" for c in LOAD_COLUMNS)

STRIKE_TABLES_SQL = f"""
WITH checked AS (
  SELECT *, CASE WHEN regexp_matches(trim(rid, ' \t\r\n'), '^[0-9]+$') THEN TRY_CAST(trim(rid, ' \t\r\n') AS BIGINT) END AS rid_num
  FROM strike_reports),
reasoned AS (
  SELECT *, CASE WHEN {_MISSING_SQL} THEN 'missing'
                 WHEN rid_num IS NULL THEN 'bad_rid'
                 WHEN pilot_warned_flag NOT IN ('Y', 'N') THEN 'bad_flag'
                 WHEN sky_conditions NOT IN ('No Cloud', 'Some Cloud', 'Overcast') THEN 'bad_sky' END AS reason
  FROM checked),
passing AS (SELECT *, line_no = min(line_no) OVER (PARTITION BY rid_num) AS is_first FROM reasoned WHERE reason IS NULL),
kept AS (SELECT * FROM passing WHERE is_first),
first_use AS (SELECT min(rid_num) AS first_rid FROM kept GROUP BY lower(airport), lower(origin)),
airports AS (
  SELECT row_number() OVER (ORDER BY f.first_rid) AS aid, k.airport AS "airportName", k.origin AS state,
         CAST(NULL AS VARCHAR) AS "airportCode"
  FROM first_use f JOIN kept k ON k.rid_num = f.first_rid),
incidents AS (
  SELECT k.rid_num AS rid,
         CAST(try_strptime(split_part(k.flight_date, ' ', 1), '%m/%d/%Y') AS DATE) AS date,
         a.aid AS origin, k.airline, k.aircraft,
         CASE WHEN k.flight_phase IN ('Landing Roll', 'Approach') THEN 'landing'
              WHEN k.flight_phase IN ('Climb', 'Take-off run') THEN 'takeoff'
              WHEN k.flight_phase = 'Descent' THEN 'inflight' ELSE 'unknown' END AS "flightPhase",
         k.altitude_ft AS altitude,
         CAST(CASE k.sky_conditions WHEN 'No Cloud' THEN 1 WHEN 'Some Cloud' THEN 2 WHEN 'Overcast' THEN 3 END AS INTEGER)
           AS conditions,
         k.pilot_warned_flag = 'Y' AS warning
  FROM kept k JOIN airports a ON lower(k.airport) = lower(a."airportName") AND lower(k.origin) = lower(a.state)
  WHERE lower(k.airline) <> 'military'),
rejects AS (
  SELECT line_no, rid, reason FROM reasoned WHERE reason IS NOT NULL
  UNION ALL SELECT line_no, rid, 'duplicate_rid' FROM passing WHERE NOT is_first
  UNION ALL SELECT line_no, rid, 'military' FROM kept WHERE lower(airline) = 'military')
"""

LOAD_STRIKE_INCIDENTS_SQL = STRIKE_TABLES_SQL + "SELECT * FROM incidents"
STRIKE_AIRPORTS_SQL = STRIKE_TABLES_SQL + "SELECT * FROM airports"
STRIKE_REJECTS_SQL = STRIKE_TABLES_SQL + "SELECT * FROM rejects"

TOP_AIRLINES_SQL = STRIKE_TABLES_SQL + """
SELECT arg_min(airline, rid) AS airline, count(*) AS num_incidents FROM incidents
GROUP BY lower(airline) ORDER BY num_incidents DESC, lower(airline) LIMIT 10
"""

ABOVE_AVERAGE_PHASES_SQL = STRIKE_TABLES_SQL + """
, c AS (SELECT "flightPhase", count(*) AS num_incidents FROM incidents GROUP BY 1)
SELECT * FROM c WHERE num_incidents > (SELECT avg(num_incidents) FROM c)
"""

PEAK_MONTHS_SQL = STRIKE_TABLES_SQL + """
, c AS (SELECT CAST(month(date) AS INTEGER) AS month, count(*) AS num_incidents FROM incidents
        WHERE date IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE num_incidents = (SELECT max(num_incidents) FROM c)
"""

INCIDENTS_PER_YEAR_SQL = STRIKE_TABLES_SQL + """
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS num_incidents FROM incidents
WHERE year(date) BETWEEN 2005 AND 2011 GROUP BY 1 ORDER BY 1
"""

_RAW_VALUE_COLUMNS = ", ".join(["rid", "aircraft", "airport", "model", "wildlife_struck", "impact", "flight_date",
                                "damage", "airline", "origin", "flight_phase", "remains_collected_flag", "remarks",
                                "wildlife_size", "sky_conditions", "species", "pilot_warned_flag", "altitude_ft",
                                "heavy_flag"])

STRIKE_RID_CONFLICTS_SQL = f"""
WITH n AS (SELECT *, CAST(trim(rid, ' \t\r\n') AS BIGINT) AS rid_num FROM strike_reports
           WHERE regexp_matches(trim(rid, ' \t\r\n'), '^[0-9]+$')),
v AS (SELECT rid_num, count(*) AS c, min(line_no) AS f FROM n GROUP BY rid_num, {_RAW_VALUE_COLUMNS})
SELECT rid_num AS rid, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions, min(f) AS first_line_no
FROM v GROUP BY rid_num HAVING sum(c) >= 2
"""


# --- deliveries loaded one after another -----------------------------------------------------

class StrikeDeliveries:
    """Strike tables fed by successive CSV deliveries under ``root``.

    Each delivery appends its new airports, its incidents, its rejects and the
    rids it loaded; earlier deliveries are never rewritten. A rid loaded by an
    earlier delivery makes a later row a duplicate (earlier deliveries hold
    lower line numbers). Airports that match a known airport ignoring case keep
    its id; new ones continue after the highest id so far, which is stored with
    each delivery as a high-water mark. Loading a committed delivery again
    changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        from relweave.operators.snapshots import AppendTable
        self.spark = spark
        self.store = AppendTable(spark, root)

    def load(self, raw: DataFrame, batch: int, also: Sequence[str] = (), frames: dict[str, DataFrame] | None = None) -> bool:
        """Load ``raw`` as delivery ``batch`` unless it is committed; incidents and rejects keep the columns ``also``.

        ``airport_sources`` has those columns of the first row that names each new airport. ``frames`` are committed along.
        """
        if self.store.has(batch):
            return False
        earlier = [b for b in self.store.batches() if b < batch]
        start = max([self.store.marks(b).get("max_aid", 0) for b in earlier], default=0)
        checked = check_reports(raw)
        ranked = materialize(first_rows_per_rid(checked).select("line_no", "rid", "rid_num", "first", *LOAD_COLUMNS[1:], *also))
        kept = ranked.filter("first")
        duplicates = ranked.filter(~F.col("first"))
        known_airports = self.store.read("airports", earlier)
        loaded_rids = self.store.read("rids", earlier)
        if loaded_rids is not None:
            duplicates = duplicates.unionByName(kept.join(loaded_rids, "rid_num", "left_semi"))
            kept = kept.join(loaded_rids, "rid_num", "left_anti")
        kept = materialize(kept)
        unmatched = kept
        if known_airports is not None:
            matched = with_airport_ids(kept, known_airports, "airport", "origin")
            unmatched = materialize(matched.filter(F.col("aid").isNull()).drop("aid"))
        fresh = materialize(build_airports(unmatched, start=start + 1).select(*AIRPORT_COLUMNS))
        sources = first_by(unmatched, airport_key(F.col("airport"), F.col("origin")), ["line_no"], keep=["line_no", *also])
        all_airports = fresh if known_airports is None else known_airports.unionByName(fresh)
        survivors = kept.filter(~is_military(F.col("airline")))
        incidents = code_incidents(with_airport_ids(survivors, all_airports, "airport", "origin"), also=also)
        rejects = (checked.filter(F.col("reason").isNotNull()).select("line_no", "rid", "reason", *also)
                   .unionByName(duplicates.select("line_no", "rid", F.lit("duplicate_rid").alias("reason"), *also))
                   .unionByName(kept.filter(is_military(F.col("airline")))
                                .select("line_no", "rid", F.lit("military").alias("reason"), *also)))
        top = fresh.agg(F.max("aid")).first()[0]
        high = survivors.agg(F.max("rid_num")).first()[0]
        tables = {"airports": fresh, "incidents": incidents, "rejects": rejects, "rids": kept.select("rid_num")}
        if also:
            tables["airport_sources"] = sources.select("line_no", *also)
        self.store.append(tables | (frames or {}), batch,
                          marks={"max_aid": max(start, top or 0), "max_rid": max(self._mark("max_rid", batch), high or 0)})
        return True

    def load_files(self, rows: DataFrame) -> bool:
        """Load the files of ``rows`` (from ``read_strike_csv``) that are not loaded yet, all in one delivery.

        The rows of all files are ranked together, so each rid and each airport
        goes to the first file that brings it, as if the files came one by one,
        and the number of jobs does not grow with the number of files. False if
        every file is known.
        """
        loaded = self.store.read("files")
        if loaded is not None:
            rows = rows.join(loaded, "file_name", "left_anti")
        files = materialize(rows.groupBy("file_name").agg(F.count("*").alias("records")))
        if files.isEmpty():
            return False
        return self.load(rows, max(self.store.batches(), default=0) + 1, ["file_name", "record_no"], {"files": files})

    def file_outcomes(self) -> DataFrame:
        """Per loaded file with records: how many there are, what became of them, and the airports it added."""
        def count(condition, name):
            return F.count_if(condition).alias(name)

        reason = F.col("reason")
        rejects = self.store.read("rejects").groupBy("file_name").agg(
            count(reason == "duplicate_rid", "duplicates"), count(reason == "military", "military"),
            count(~reason.isin("duplicate_rid", "military"), "invalid"))
        incidents = self.store.read("incidents").groupBy("file_name").agg(F.count("*").alias("incidents"))
        airports = self.store.read("airport_sources").groupBy("file_name").agg(F.count("*").alias("new_airports"))
        counts = ["incidents", "duplicates", "military", "invalid", "new_airports"]
        return (self.store.read("files").join(incidents, "file_name", "left").join(rejects, "file_name", "left")
                .join(airports, "file_name", "left").fillna(0, counts).select("file_name", "records", *counts))

    def _mark(self, name: str, batch: int) -> int:
        return max([self.store.marks(b).get(name, 0) for b in self.store.batches() if b < batch], default=0)

    def apply_requests(self, requests: DataFrame, batch: int, as_of_year: int | None = None) -> bool:
        """Append a batch of add-incident requests as delivery ``batch``: only the new rows are written."""
        from relweave.plans import incidents as requests_job
        if self.store.has(batch):
            return False
        earlier = [b for b in self.store.batches() if b < batch]
        airports = self.store.read("airports", earlier)
        incidents = self.store.read("incidents", earlier)
        result = requests_job.add_incidents(
            requests, incidents, airports, as_of_year or requests_job.AS_OF_YEAR,
            max_rid=self._mark("max_rid", batch), max_aid=self._mark("max_aid", batch))
        added = materialize(result.incidents.select(*requests_job.REQUEST_INCIDENT_COLUMNS))
        new_airports = materialize(result.new_airports)
        top = new_airports.agg(F.max("aid")).first()[0]
        high = added.agg(F.max("rid")).first()[0]
        self.store.append({"airports": new_airports.select(*AIRPORT_COLUMNS),
                           "incidents": added.select(*INCIDENT_COLUMNS),
                           "rids": added.select(F.col("rid").alias("rid_num")),
                           "requests_applied": added, "new_airports": new_airports,
                           "request_rejects": result.rejects}, batch,
                          marks={"max_aid": max(self._mark("max_aid", batch), top or 0),
                                 "max_rid": max(self._mark("max_rid", batch), high or 0)})
        return True

    def airports(self) -> DataFrame:
        return self.store.read("airports", with_batch="batch")

    def incidents(self) -> DataFrame:
        return self.store.read("incidents")

    def rejects(self) -> DataFrame:
        return self.store.read("rejects")


def phase_damage_rates(raw: DataFrame) -> DataFrame:
    """Per loaded flight-phase group: incidents, incidents whose report says damage, and the share.

    Uses the rows the load keeps as incidents (first row per rid, military
    purged), so the counts agree with the incidents table.
    """
    ranked = first_rows_per_rid(check_reports(raw))
    kept = delete_where(ranked.filter("first"), is_military(F.col("airline")))
    damaged = F.coalesce(F.col("damage") == "Caused damage", F.lit(False))
    return (kept.groupBy(flight_phase_group(F.col("flight_phase")).alias("flightPhase"))
            .agg(F.count(F.lit(1)).alias("num_incidents"),
                 F.sum(damaged.cast("long")).alias("num_damaged"))
            .withColumn("damage_rate", F.col("num_damaged") / F.col("num_incidents")))


def phase_damage_rates_job(spark: SparkSession, base: str) -> DataFrame:
    return phase_damage_rates(Tables(spark, base).strike_reports)


PHASE_DAMAGE_RATES_SQL = STRIKE_TABLES_SQL + """
, d AS (SELECT k.rid_num, coalesce(k.damage = 'Caused damage', false) AS damaged FROM kept k)
SELECT i."flightPhase", count(*) AS num_incidents, CAST(sum(CAST(d.damaged AS BIGINT)) AS BIGINT) AS num_damaged,
       sum(CAST(d.damaged AS BIGINT)) / count(*) AS damage_rate
FROM incidents i JOIN d ON d.rid_num = i.rid GROUP BY i."flightPhase"
"""


def airport_peaks(incidents: DataFrame, airports: DataFrame, days: int = 30) -> DataFrame:
    """Per airport, the ``days`` days in a row with the most incidents, to time wildlife control.

    Windows begin on a day with an incident; of equal ones the earliest counts.
    Incidents are counted per day first, so a busy airport brings at most one
    row per calendar day to its window.
    """
    daily = incidents.filter(F.col("date").isNotNull()).groupBy("origin", "date").agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy("origin").orderBy(F.unix_date("date")).rangeBetween(0, days - 1)
    peaks = daily.withColumn("_peak", F.sum("_n").over(ahead)).groupBy(F.col("origin").alias("aid")).agg(
        F.min(F.struct(-F.col("_peak"), "date"))["date"].alias("start_date"),
        F.max("_peak").alias("peak_incidents"), F.sum("_n").alias("num_incidents"))
    return airports.select("aid", "airportName", "state").join(peaks, "aid")


AIRPORT_PEAK_30_DAYS_SQL = STRIKE_TABLES_SQL + """
, dated AS (SELECT origin, date FROM incidents WHERE date IS NOT NULL),
peaks AS (SELECT a.origin, a.date, count(*) AS n FROM (SELECT DISTINCT origin, date FROM dated) a
          JOIN dated b ON b.origin = a.origin AND b.date BETWEEN a.date AND a.date + 29 GROUP BY 1, 2),
best AS (SELECT * FROM peaks QUALIFY row_number() OVER (PARTITION BY origin ORDER BY n DESC, date) = 1)
SELECT aid, "airportName", state, p.date AS start_date, p.n AS peak_incidents,
       (SELECT count(*) FROM dated d WHERE d.origin = aid) AS num_incidents
FROM airports JOIN best p ON p.origin = aid
"""


def airport_peak_30_days_job(spark: SparkSession, base: str) -> DataFrame:
    load = strike_load_job(spark, base)
    return airport_peaks(load.incidents, load.airports)
