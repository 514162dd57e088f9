"""Add incidents from a batch of requests to the loaded strike tables.

A request names an airport, a date as year, month and day, and the coded
fields of an incident. Requests are applied in ``request_id`` order; repeated
deliveries of a request (same ``request_id``) are one request. Validation
depends only on the request itself, so all requests are checked at once and
each rejected one gets the first rule it breaks. Accepted requests then take
consecutive rids after the largest loaded rid, in request order, and airports
not yet known (name and state ignoring case) get ids after the largest
loaded aid, in order of their first accepted request. No military purge is
applied on this path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.functions.text import date_from_parts
from relweave.operators.checks import (check_report, missing_references, outside_domain,
                                       rows_with_duplicate_keys, rows_with_nulls)
from relweave.operators.dedupe import first_by
from relweave.operators.sequence import number_rows
from relweave.plans import strikes
from relweave.session import work_dir
from relweave.sources.tables import Tables

FIRST_YEAR = 1900
AS_OF_YEAR = 2026

REQUEST_INCIDENT_COLUMNS = ["request_id"] + strikes.INCIDENT_COLUMNS


def request_reason(as_of_year: int = AS_OF_YEAR) -> Column:
    """The first validation rule a request breaks, or null when it is valid."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return (F.when(y.isNull() | (y < FIRST_YEAR) | (y > as_of_year), "year")
            .when(m.isNull() | (m < 1) | (m > 12), "month")
            .when(d.isNull() | (d < 1) | (d > 31), "day")
            .when(date_from_parts(y, m, d).isNull(), "date")
            .when(F.col("pilot_warned_flag").isNull() | ~F.col("pilot_warned_flag").isin(strikes.WARNING_FLAGS), "flag")
            .when(strikes.sky_condition_id(F.col("sky_conditions")).isNull(), "sky"))


@dataclass
class IncidentBatch:
    """Result of applying one batch of requests."""

    incidents: DataFrame      # accepted requests as incidents, with request_id
    new_airports: DataFrame   # airports created by the batch, with the request that created them
    rejects: DataFrame        # request_id, reason


def check_requests(requests: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """One row per request with ``reason``, the first rule it breaks (or null)."""
    return requests.dropDuplicates(["request_id"]).withColumn("reason", request_reason(as_of_year))


def rejected_requests(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("request_id", "reason")


def add_incidents(requests: DataFrame, incidents: DataFrame, airports: DataFrame,
                  as_of_year: int = AS_OF_YEAR, max_rid: int | None = None,
                  max_aid: int | None = None) -> IncidentBatch:
    """Validate requests, resolve or create airports, and number accepted incidents.

    ``max_rid`` and ``max_aid`` are the high-water marks of the tables; when
    they are not given they are read from ``incidents`` and ``airports``.
    """
    checked = check_requests(requests, as_of_year)
    rejects = rejected_requests(checked)
    accepted = checked.filter(F.col("reason").isNull())

    high = max_rid if max_rid is not None else (incidents.agg(F.max("rid")).first()[0] or 0)
    top_aid = max_aid if max_aid is not None else (airports.agg(F.max("aid")).first()[0] or 0)

    known = strikes.with_airport_ids(accepted, airports, "airport", "origin")
    unknown = known.filter(F.col("aid").isNull())
    firsts = first_by(unknown, strikes.airport_key(F.col("airport"), F.col("origin")), ["request_id"],
                      keep=["request_id", "airport", "origin"])
    new_airports = number_rows(firsts, ["request_id"], "aid", start=top_aid + 1).select(
        "aid", F.col("airport").alias("airportName"), F.col("origin").alias("state"),
        F.lit(None).cast("string").alias("airportCode"), "request_id")

    resolved = (strikes.with_airport_ids(unknown.drop("aid"), new_airports, "airport", "origin")
                .unionByName(known.filter(F.col("aid").isNotNull())))
    numbered = number_rows(resolved, ["request_id"], "rid_new", start=high + 1)
    coded = numbered.select(
        "request_id",
        F.col("rid_new").alias("rid"),
        date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("date"),
        F.col("aid").cast("long").alias("origin"), "airline", "aircraft",
        strikes.flight_phase_group(F.col("flight_phase")).alias("flightPhase"),
        F.col("altitude_ft").alias("altitude"),
        strikes.sky_condition_id(F.col("sky_conditions")).alias("conditions"),
        (F.col("pilot_warned_flag") == "Y").alias("warning"))
    return IncidentBatch(coded, new_airports, rejects)


def rejected_airports(requests: DataFrame, airports: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Airports that only rejected requests name: the first of these requests, its spelling, and how many there are.

    An accepted request's airport is in the tables or joins them, so airports
    are held against the loaded ones and the accepted requests; no ids are assigned.
    """
    named = check_requests(requests, as_of_year).filter("airport is not null and origin is not null").select(
        "request_id", "reason", "airport", "origin", F.lower("airport").alias("name_key"), F.lower("origin").alias("state_key"))
    keys = ["name_key", "state_key"]
    rejected = named.filter("reason is not null")
    reached = (named.filter("reason is null").select(keys)
               .unionByName(airports.select(F.lower("airportName").alias("name_key"), F.lower("state").alias("state_key"))))
    lost = (rejected.groupBy(keys).agg(F.min("request_id").alias("first_request_id"), F.count("*").alias("num_requests"))
            .join(reached, keys, "left_anti"))
    spelt = rejected.select(F.col("request_id").alias("first_request_id"), F.col("airport").alias("airportName"), F.col("origin").alias("state"))
    return lost.join(spelt, "first_request_id").select("first_request_id", "airportName", "state", "num_requests")


def integrity_report(incidents: DataFrame, airports: DataFrame) -> DataFrame:
    """Counts of incidents or airports breaking each rule of the star schema (all 0 when correct)."""
    lowered = airports.withColumn("_n", F.lower("airportName")).withColumn("_s", F.lower("state"))
    return check_report({
        "not_null": rows_with_nulls(incidents, ["rid", "origin", "airline", "aircraft", "altitude",
                                                "conditions", "warning"]),
        "unique_rid": rows_with_duplicate_keys(incidents, ["rid"]),
        "origin_ref": missing_references(incidents, airports, "origin", "aid"),
        "unique_airport": rows_with_duplicate_keys(lowered, ["_n", "_s"]),
        "phase_domain": outside_domain(incidents, "flightPhase", strikes.PHASE_DOMAIN),
        "conditions_ref": incidents.filter(F.col("conditions").isNull()
                                           | ~F.col("conditions").isin([c for c, _ in strikes.SKY_CONDITIONS])),
    })


def incident_batch_job(spark: SparkSession, base: str) -> tuple[strikes.StrikeLoad, IncidentBatch]:
    t = Tables(spark, base)
    load = strikes.load_strikes(t.strike_reports).materialized()
    return load, add_incidents(t.incident_requests, load.incidents, load.airports)


def add_incidents_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the strike tables, append the request batch to them, return the accepted incidents."""
    t = Tables(spark, base)
    store = strikes.StrikeDeliveries(spark, work_dir(spark, "strikes"))
    store.load(t.strike_reports, 1)
    store.apply_requests(t.incident_requests, 2)
    return store.store.read("requests_applied", [2])


def add_incident_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return rejected_requests(check_requests(Tables(spark, base).incident_requests))


def add_incident_airports_job(spark: SparkSession, base: str) -> DataFrame:
    return incident_batch_job(spark, base)[1].new_airports


def incident_requests_rejected_airports_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rejected_airports(t.incident_requests, strikes.load_strikes(t.strike_reports).airports)


def incident_integrity_report_job(spark: SparkSession, base: str) -> DataFrame:
    load, batch = incident_batch_job(spark, base)
    incidents = load.incidents.unionByName(batch.incidents.select(*strikes.INCIDENT_COLUMNS))
    airports = load.airports.unionByName(batch.new_airports.select(*strikes.AIRPORT_COLUMNS))
    return integrity_report(incidents, airports)


# --- the same results in plain SQL ---------------------------------------------------------

REQUEST_TABLES_SQL = strikes.STRIKE_TABLES_SQL + """
, req AS (SELECT DISTINCT * FROM incident_requests),
checked_req AS (
  SELECT *, CASE
    WHEN year IS NULL OR year < 1900 OR year > 2026 THEN 'year'
    WHEN month IS NULL OR month < 1 OR month > 12 THEN 'month'
    WHEN day IS NULL OR day < 1 OR day > 31 THEN 'day'
    WHEN try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') IS NULL THEN 'date'
    WHEN pilot_warned_flag IS NULL OR pilot_warned_flag NOT IN ('Y', 'N') THEN 'flag'
    WHEN sky_conditions IS NULL OR sky_conditions NOT IN ('No Cloud', 'Some Cloud', 'Overcast') THEN 'sky'
  END AS reason FROM req),
accepted AS (SELECT * FROM checked_req WHERE reason IS NULL),
known AS (SELECT a.*, ap.aid FROM accepted a LEFT JOIN airports ap
          ON lower(a.airport) IS NOT DISTINCT FROM lower(ap."airportName")
         AND lower(a.origin) IS NOT DISTINCT FROM lower(ap.state)),
new_keys AS (SELECT min(request_id) AS first_request FROM known WHERE aid IS NULL
             GROUP BY lower(airport), lower(origin)),
new_airports AS (
  SELECT (SELECT max(aid) FROM airports) + row_number() OVER (ORDER BY n.first_request) AS aid,
         k.airport AS "airportName", k.origin AS state, CAST(NULL AS VARCHAR) AS "airportCode",
         n.first_request AS request_id
  FROM new_keys n JOIN known k ON k.request_id = n.first_request),
resolved AS (
  SELECT k.*, coalesce(k.aid, na.aid) AS final_aid FROM known k LEFT JOIN new_airports na
    ON k.aid IS NULL AND lower(k.airport) IS NOT DISTINCT FROM lower(na."airportName")
   AND lower(k.origin) IS NOT DISTINCT FROM lower(na.state)),
added AS (
  SELECT request_id,
         (SELECT max(rid) FROM incidents) + row_number() OVER (ORDER BY request_id) AS rid,
         make_date(year, month, day) AS date, final_aid AS origin, airline, aircraft,
         CASE WHEN flight_phase IN ('Landing Roll', 'Approach') THEN 'landing'
              WHEN flight_phase IN ('Climb', 'Take-off run') THEN 'takeoff'
              WHEN flight_phase = 'Descent' THEN 'inflight' ELSE 'unknown' END AS "flightPhase",
         altitude_ft AS altitude,
         CAST(CASE sky_conditions WHEN 'No Cloud' THEN 1 WHEN 'Some Cloud' THEN 2 WHEN 'Overcast' THEN 3 END AS INTEGER)
           AS conditions,
         pilot_warned_flag = 'Y' AS warning
  FROM resolved)
"""

ADD_INCIDENTS_SQL = REQUEST_TABLES_SQL + "SELECT * FROM added"
ADD_INCIDENT_REJECTS_SQL = REQUEST_TABLES_SQL + "SELECT request_id, reason FROM checked_req WHERE reason IS NOT NULL"
ADD_INCIDENT_AIRPORTS_SQL = REQUEST_TABLES_SQL + "SELECT * FROM new_airports"
INCIDENT_REQUESTS_REJECTED_AIRPORTS_SQL = REQUEST_TABLES_SQL + """
, lost AS (SELECT min(request_id) AS first_request_id, count(*) AS num_requests FROM checked_req r
           WHERE reason IS NOT NULL AND airport IS NOT NULL AND origin IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM (SELECT "airportName", state FROM airports UNION ALL SELECT "airportName", state FROM new_airports) a
             WHERE lower(a."airportName") = lower(r.airport) AND lower(a.state) = lower(r.origin))
           GROUP BY lower(airport), lower(origin))
SELECT first_request_id, airport AS "airportName", origin AS state, num_requests
FROM lost JOIN req ON request_id = first_request_id
"""

INCIDENT_INTEGRITY_REPORT_SQL = ADD_INCIDENTS_SQL.replace("SELECT * FROM added", """
, all_incidents AS (SELECT rid, origin, airline, aircraft, "flightPhase", altitude, conditions, warning FROM incidents
                    UNION ALL
                    SELECT rid, origin, airline, aircraft, "flightPhase", altitude, conditions, warning FROM added),
all_airports AS (SELECT aid, "airportName", state FROM airports UNION ALL SELECT aid, "airportName", state FROM new_airports)
SELECT 'not_null' AS "check", count(*) AS violations FROM all_incidents
  WHERE rid IS NULL OR origin IS NULL OR airline IS NULL OR aircraft IS NULL OR altitude IS NULL
     OR conditions IS NULL OR warning IS NULL
UNION ALL SELECT 'unique_rid', count(*) FROM all_incidents WHERE rid IN (
  SELECT rid FROM all_incidents GROUP BY rid HAVING count(*) > 1)
UNION ALL SELECT 'origin_ref', count(*) FROM all_incidents
  WHERE origin IS NOT NULL AND origin NOT IN (SELECT aid FROM all_airports WHERE aid IS NOT NULL)
UNION ALL SELECT 'unique_airport', count(*) FROM all_airports a WHERE EXISTS (
  SELECT 1 FROM (SELECT lower("airportName") AS n, lower(state) AS s FROM all_airports GROUP BY 1, 2
                 HAVING count(*) > 1) d
  WHERE d.n = lower(a."airportName") AND d.s = lower(a.state))
UNION ALL SELECT 'phase_domain', count(*) FROM all_incidents
  WHERE "flightPhase" IS NOT NULL AND "flightPhase" NOT IN ('takeoff', 'landing', 'inflight', 'unknown')
UNION ALL SELECT 'conditions_ref', count(*) FROM all_incidents WHERE conditions IS NULL OR conditions NOT IN (1, 2, 3)
""")
