"""Media-store queries: customers, invoices, invoice lines and the track catalogue.

Inputs are the raw extracts ``store_customers``, ``store_invoices``,
``invoice_lines``, ``catalog_tracks``, ``catalog_albums``, ``catalog_artists``
and ``media_types``. ``invoice_lines`` may deliver a line more than once (same
``invoice_line_id``, identical row); those copies count once wherever a query
is about lines.

Each query is a function of DataFrames; ``*_job(spark, base)`` reads the
tables under ``base`` and runs it. The ``*_SQL`` constants state the same
result in plain SQL over tables of the same names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relweave.operators.checks import null_counts
from relweave.operators.snapshots import SnapshotTable
from relweave.session import materialize, work_dir
from relweave.sources.tables import Tables


def unique_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines with re-delivered copies removed (copies share ``invoice_line_id``)."""
    return lines.dropDuplicates(["invoice_line_id"])


# --- customers and purchases -------------------------------------------------------------

def purchasers(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Customers with at least one invoice: a semi join, so many invoices still give one row."""
    return (customers.join(invoices.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "last_name", "city", "state"))


PURCHASERS_SQL = """
SELECT customer_id, last_name, city, state FROM store_customers c
WHERE EXISTS (SELECT 1 FROM store_invoices i WHERE i.customer_id = c.customer_id)
"""


def buyers_per_state(customers: DataFrame, invoices: DataFrame, country: str = "USA") -> DataFrame:
    """Distinct buying customers of one country per state, in state order (null first)."""
    buyers = (customers.filter(F.col("country") == country)
              .join(invoices.select("customer_id"), "customer_id", "left_semi"))
    return (buyers.groupBy("state").agg(F.countDistinct("customer_id").alias("num_customers"))
            .orderBy(F.col("state").asc_nulls_first()))


BUYERS_PER_STATE_SQL = """
SELECT state, count(DISTINCT customer_id) AS num_customers FROM store_customers c
WHERE country = 'USA' AND EXISTS (SELECT 1 FROM store_invoices i WHERE i.customer_id = c.customer_id)
GROUP BY state ORDER BY state NULLS FIRST
"""


def non_purchaser_count(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Number of customers without any invoice (anti join, then a global count)."""
    return (customers.join(invoices.select("customer_id"), "customer_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("num_customers")))


NON_PURCHASER_COUNT_SQL = """
SELECT count(*) AS num_customers FROM store_customers c
WHERE NOT EXISTS (SELECT 1 FROM store_invoices i WHERE i.customer_id = c.customer_id)
"""


def invoice_customer_orphans(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoices whose non-null customer is missing from the customers table."""
    return (invoices.filter(F.col("customer_id").isNotNull())
            .join(customers.select("customer_id"), "customer_id", "left_anti")
            .select("invoice_id", "customer_id"))


INVOICE_CUSTOMER_ORPHANS_SQL = """
SELECT invoice_id, customer_id FROM store_invoices i
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_customers c WHERE c.customer_id = i.customer_id)
"""


def approx_distinct_buyers_per_state(invoices: DataFrame, bits: int = 14) -> DataFrame:
    """Invoices and estimated distinct customers per billing (country, state).

    The estimate comes from a HyperLogLog sketch with ``2**bits`` registers (14:
    a standard error under 1 percent): a small sketch per group, merged across
    tasks, instead of a distinct-key shuffle.
    """
    return (invoices.groupBy("billing_country", "billing_state")
            .agg(F.count(F.lit(1)).alias("n_invoices"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", bits)), F.lit(0)).alias("est_customers")))


# --- invoice lines -----------------------------------------------------------------------

def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per invoice: ``Total`` (sum of price times quantity) and ``NumberOfItems`` (sum of quantity)."""
    return (unique_lines(lines).groupBy("invoice_id")
            .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("Total"),
                 F.sum("quantity").cast("long").alias("NumberOfItems")))


INVOICE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines)
SELECT invoice_id, sum(unit_price * quantity) AS "Total", CAST(sum(quantity) AS BIGINT) AS "NumberOfItems"
FROM l GROUP BY invoice_id
"""


def average_line_value(lines: DataFrame) -> DataFrame:
    """Mean of quantity times unit price over distinct lines, rounded half to even."""
    valid = unique_lines(lines).filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    return valid.agg(F.bround(F.avg(F.col("quantity") * F.col("unit_price")), 2)
                     .alias("average_line_value"))


AVERAGE_LINE_VALUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines)
SELECT round_even(avg(quantity * unit_price), 2) AS average_line_value FROM l
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
"""


def apply_discount(totals: DataFrame, min_items: int = 5, rate: float = 0.9) -> DataFrame:
    """``DiscPrice``: ``Total * rate`` when more than ``min_items`` items, else ``Total``."""
    return totals.withColumn(
        "DiscPrice",
        F.when(F.col("Total").isNull(), F.lit(None).cast("double"))
        .when(F.col("NumberOfItems") > min_items, F.col("Total") * F.lit(rate))
        .otherwise(F.col("Total")))


def enrich_invoices(invoices: DataFrame, lines: DataFrame, min_items: int = 5,
                    rate: float = 0.9) -> DataFrame:
    """Invoices with a fresh ``DiscPrice``; an existing ``DiscPrice`` column is replaced.

    Totals are aggregated per invoice before the join, so the join is one row
    to one row and the discount is applied exactly once, also when the job
    runs on its own output.
    """
    base = invoices.drop("DiscPrice") if "DiscPrice" in invoices.columns else invoices
    disc = apply_discount(invoice_totals(lines), min_items, rate).select("invoice_id", "DiscPrice")
    return base.join(disc, "invoice_id", "left")


ENRICH_INVOICES_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
t AS (SELECT invoice_id, sum(unit_price * quantity) AS total, sum(quantity) AS items FROM l GROUP BY invoice_id)
SELECT i.invoice_id, i.customer_id, i.invoice_date, i.billing_city, i.billing_state, i.billing_country,
       CASE WHEN t.total IS NULL THEN NULL WHEN t.items > 5 THEN t.total * 0.9 ELSE t.total END AS "DiscPrice"
FROM store_invoices i LEFT JOIN t ON t.invoice_id = i.invoice_id
"""


def write_enriched_invoices(table: SnapshotTable, lines: DataFrame, min_items: int = 5,
                            rate: float = 0.9) -> DataFrame:
    """Write ``DiscPrice`` back into the invoices snapshot table and return the new version.

    The new version goes to its own folder; the version being read is never
    the one being written.
    """
    enriched = enrich_invoices(table.read(), lines, min_items, rate)
    return table.commit(enriched)


def discounted_invoices_preview(invoices: DataFrame, lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` enriched invoices with the smallest ids (a top-k, not a sample)."""
    first = invoices.orderBy("invoice_id").limit(n)
    return enrich_invoices(first, lines.join(first.select("invoice_id"), "invoice_id", "left_semi")).orderBy("invoice_id")


DISCOUNTED_INVOICES_PREVIEW_SQL = ENRICH_INVOICES_SQL + " ORDER BY i.invoice_id LIMIT 10"


def invoice_line_orphans(lines: DataFrame, invoices: DataFrame, tracks: DataFrame) -> DataFrame:
    """Distinct lines whose non-null invoice or track id matches nothing."""
    inv = invoices.select("invoice_id").distinct().withColumn("_inv_found", F.lit(True))
    trk = tracks.select("track_id").distinct().withColumn("_trk_found", F.lit(True))
    x = (unique_lines(lines).select("invoice_line_id", "invoice_id", "track_id")
         .join(inv, "invoice_id", "left").join(trk, "track_id", "left"))
    missing_invoice = F.col("invoice_id").isNotNull() & F.col("_inv_found").isNull()
    missing_track = F.col("track_id").isNotNull() & F.col("_trk_found").isNull()
    return (x.select("invoice_line_id", "invoice_id", "track_id",
                     missing_invoice.alias("missing_invoice"), missing_track.alias("missing_track"))
            .filter(F.col("missing_invoice") | F.col("missing_track")))


INVOICE_LINE_ORPHANS_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id FROM invoice_lines),
f AS (
  SELECT invoice_line_id, invoice_id, track_id,
    (invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM store_invoices)) AS missing_invoice,
    (track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM catalog_tracks)) AS missing_track
  FROM l)
SELECT * FROM f WHERE missing_invoice OR missing_track
"""


def duplicate_invoice_lines(lines: DataFrame) -> DataFrame:
    """Line ids delivered on two or more rows, with row and distinct-version counts.

    Versions are counted by grouping on all columns first (a partial
    aggregate), so no row-expanding distinct aggregate is needed.
    """
    versions = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("invoice_line_id")
            .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_rows") >= 2))


DUPLICATE_INVOICE_LINES_SQL = """
WITH v AS (SELECT invoice_line_id, invoice_id, track_id, unit_price, quantity, count(*) AS n
           FROM invoice_lines GROUP BY ALL)
SELECT invoice_line_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY invoice_line_id HAVING sum(n) >= 2
"""


# --- catalogue ---------------------------------------------------------------------------

def tracks_per_album_title(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Track count per album title; albums sharing a title merge into one row."""
    return (tracks.select("album_id").join(albums.select("album_id", "title"), "album_id")
            .groupBy("title").agg(F.count(F.lit(1)).alias("num_tracks")))


TRACKS_PER_ALBUM_TITLE_SQL = """
SELECT a.title, count(*) AS num_tracks FROM catalog_tracks t JOIN catalog_albums a ON a.album_id = t.album_id
GROUP BY a.title
"""


def tracks_per_media_type(media_types: DataFrame, tracks: DataFrame) -> DataFrame:
    """Track count per media type, zero for unused types; tracks are counted before the join."""
    counts = tracks.groupBy("media_type_id").agg(F.count(F.lit(1)).alias("num_tracks"))
    return (media_types.select("media_type_id", "name").join(counts, "media_type_id", "left")
            .select("media_type_id", "name", F.coalesce("num_tracks", F.lit(0)).cast("long").alias("num_tracks")))


TRACKS_PER_MEDIA_TYPE_SQL = """
SELECT m.media_type_id, m.name, count(t.track_id) AS num_tracks
FROM media_types m LEFT JOIN catalog_tracks t ON t.media_type_id = m.media_type_id
GROUP BY m.media_type_id, m.name
"""


def symphony_album_count(albums: DataFrame, word: str = "symphony") -> DataFrame:
    """Albums whose title contains ``word`` in any letter case."""
    pattern = "%" + word.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    return albums.filter(F.col("title").ilike(pattern)).agg(F.count(F.lit(1)).alias("num_albums"))


SYMPHONY_ALBUM_COUNT_SQL = """
SELECT count(*) AS num_albums FROM catalog_albums WHERE title ILIKE '%symphony%'
"""


def artist_tracks(albums: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Tracks with their artist name (inner joins: tracks without album or artist drop out)."""
    return (tracks.join(albums.select("album_id", "artist_id"), "album_id")
            .join(artists.select("artist_id", "name"), "artist_id"))


def hours_per_artist(albums: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Playing hours per artist name (namesakes merge), rounded half away from zero."""
    return (artist_tracks(albums, tracks.select("album_id", "milliseconds"), artists)
            .groupBy("name").agg(F.round(F.sum("milliseconds") / F.lit(3600000.0), 2).alias("hours")))


HOURS_PER_ARTIST_SQL = """
SELECT ar.name, round(sum(t.milliseconds) / 3600000.0, 2) AS hours
FROM catalog_tracks t JOIN catalog_albums al ON al.album_id = t.album_id
JOIN catalog_artists ar ON ar.artist_id = al.artist_id GROUP BY ar.name
"""


def top_artist_by_tracks(albums: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """The artist name with the most tracks; ties go to the smaller name, null last."""
    counts = (artist_tracks(albums, tracks.select("album_id"), artists)
              .groupBy("name").agg(F.count(F.lit(1)).alias("num_tracks")))
    return counts.orderBy(F.col("num_tracks").desc(), F.col("name").asc_nulls_last()).limit(1)


TOP_ARTIST_BY_TRACKS_SQL = """
SELECT ar.name, count(*) AS num_tracks
FROM catalog_tracks t JOIN catalog_albums al ON al.album_id = t.album_id
JOIN catalog_artists ar ON ar.artist_id = al.artist_id GROUP BY ar.name
ORDER BY num_tracks DESC, ar.name ASC NULLS LAST LIMIT 1
"""


def multi_genre_artists(albums: DataFrame, tracks: DataFrame, artists: DataFrame,
                        min_genres: int = 3) -> DataFrame:
    """Artist names whose tracks span more than ``min_genres`` distinct genres."""
    with_genre = tracks.select("album_id", "genre_id").filter(F.col("genre_id").isNotNull())
    return (artist_tracks(albums, with_genre, artists)
            .groupBy("name").agg(F.countDistinct("genre_id").alias("num_genres"))
            .filter(F.col("num_genres") > min_genres))


MULTI_GENRE_ARTISTS_SQL = """
SELECT ar.name, count(DISTINCT t.genre_id) AS num_genres
FROM catalog_tracks t JOIN catalog_albums al ON al.album_id = t.album_id
JOIN catalog_artists ar ON ar.artist_id = al.artist_id
WHERE t.genre_id IS NOT NULL GROUP BY ar.name HAVING count(DISTINCT t.genre_id) > 3
"""

# Required (not-null) columns of the catalogue and sales tables, as (table, column).
REQUIRED_CATALOG_COLUMNS = [
    ("catalog_tracks", "album_id"), ("catalog_tracks", "genre_id"),
    ("catalog_tracks", "media_type_id"), ("catalog_tracks", "milliseconds"),
    ("catalog_albums", "title"), ("catalog_albums", "artist_id"),
    ("catalog_artists", "name"),
    ("invoice_lines", "invoice_id"), ("invoice_lines", "track_id"),
    ("invoice_lines", "unit_price"), ("invoice_lines", "quantity"),
]


def catalog_required_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and row count for each required column (one scan per table)."""
    by_table: dict[str, list[str]] = {}
    for table, column in REQUIRED_CATALOG_COLUMNS:
        by_table.setdefault(table, []).append(column)
    parts = [null_counts(tables[t], cols, t) for t, cols in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CATALOG_REQUIRED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) AS total_rows FROM {t}" for t, c in REQUIRED_CATALOG_COLUMNS)


# --- jobs over a folder of tables ----------------------------------------------------------

def purchasers_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return purchasers(t.store_customers, t.store_invoices)


def buyers_per_state_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return buyers_per_state(t.store_customers, t.store_invoices)


def non_purchaser_count_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return non_purchaser_count(t.store_customers, t.store_invoices)


def invoice_customer_orphans_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return invoice_customer_orphans(t.store_invoices, t.store_customers)


def approx_distinct_buyers_per_state_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_buyers_per_state(Tables(spark, base).store_invoices)


def invoice_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return invoice_totals(Tables(spark, base).invoice_lines)


def average_line_value_job(spark: SparkSession, base: str) -> DataFrame:
    return average_line_value(Tables(spark, base).invoice_lines)


def enrich_invoices_job(spark: SparkSession, base: str) -> DataFrame:
    """Copy the invoices into a snapshot table, write ``DiscPrice`` back, return the new version."""
    t = Tables(spark, base)
    table = SnapshotTable(spark, work_dir(spark, "invoices"))
    table.commit(t.store_invoices)
    return write_enriched_invoices(table, t.invoice_lines)


def discounted_invoices_preview_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return discounted_invoices_preview(t.store_invoices, t.invoice_lines)


def invoice_line_orphans_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return invoice_line_orphans(t.invoice_lines, t.store_invoices, t.catalog_tracks)


def duplicate_invoice_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_invoice_lines(Tables(spark, base).invoice_lines)


def tracks_per_album_title_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tracks_per_album_title(t.catalog_tracks, t.catalog_albums)


def tracks_per_media_type_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tracks_per_media_type(t.media_types, t.catalog_tracks)


def symphony_album_count_job(spark: SparkSession, base: str) -> DataFrame:
    return symphony_album_count(Tables(spark, base).catalog_albums)


def hours_per_artist_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return hours_per_artist(t.catalog_albums, t.catalog_tracks, t.catalog_artists)


def top_artist_by_tracks_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_artist_by_tracks(t.catalog_albums, t.catalog_tracks, t.catalog_artists)


def multi_genre_artists_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return multi_genre_artists(t.catalog_albums, t.catalog_tracks, t.catalog_artists)


def catalog_required_values_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    names = sorted({table for table, _ in REQUIRED_CATALOG_COLUMNS})
    return catalog_required_values({n: getattr(t, n) for n in names})


def customer_spend(customers: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer with invoices: invoices, invoices with lines, and the total over their distinct lines.

    Line totals are aggregated per invoice first (one row per invoice), then per
    customer, so the join never fans out lines.
    """
    totals = invoice_totals(lines).select("invoice_id", "Total", "NumberOfItems")
    per_invoice = invoices.select("invoice_id", "customer_id").join(totals, "invoice_id", "left")
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_invoices"), F.count("NumberOfItems").alias("num_invoices_with_lines"),
        F.sum("Total").alias("total_spent"))
    return customers.select("customer_id", "last_name", "country").join(per_customer, "customer_id")


CUSTOMER_SPEND_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
t AS (SELECT invoice_id, sum(unit_price * quantity) AS total, count(*) AS n FROM l GROUP BY invoice_id),
p AS (SELECT i.customer_id, count(*) AS num_invoices, count(t.n) AS num_invoices_with_lines,
             sum(t.total) AS total_spent
      FROM store_invoices i LEFT JOIN t ON t.invoice_id = i.invoice_id GROUP BY i.customer_id)
SELECT c.customer_id, c.last_name, c.country, p.num_invoices, p.num_invoices_with_lines, p.total_spent
FROM store_customers c JOIN p ON p.customer_id = c.customer_id
"""


def customer_spend_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_spend(t.store_customers, t.store_invoices, t.invoice_lines)


def monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Per billing country and month: invoices, and the sum of their discounted prices (null if none has one)."""
    month = F.trunc("invoice_date", "month").alias("month")
    return enriched.groupBy("billing_country", month).agg(
        F.count(F.lit(1)).alias("num_invoices"), F.sum("DiscPrice").alias("revenue"))


STORE_MONTHLY_REVENUE_SQL = f"""
SELECT billing_country, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       count(*) AS num_invoices, sum("DiscPrice") AS revenue
FROM ({ENRICH_INVOICES_SQL}) GROUP BY 1, 2
"""


def store_monthly_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return monthly_revenue(enrich_invoices(t.store_invoices, t.invoice_lines))


def customer_retention(invoices: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in that month and in each later one.

    A customer's months are gathered as a set, so invoices are shuffled once and
    a customer with very many of them is combined before the shuffle. Invoices
    without a customer or a date are left out.
    """
    month = F.to_date(F.trunc("invoice_date", "month"))
    months = (invoices.filter("customer_id is not null and invoice_date is not null")
              .groupBy("customer_id").agg(F.collect_set(month).alias("months")))
    active = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count("*").alias("num_customers")))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("num_customers"))).over(Window.partitionBy("cohort"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return active.select("cohort", "month", since.alias("months_since"), size.alias("cohort_size"), "num_customers",
                         (F.col("num_customers") / size).alias("share"))


CUSTOMER_RETENTION_SQL = """
WITH b AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM store_invoices
           WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM b GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS num_customers, count(*) / cohort_size AS share
FROM b JOIN f USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""


def customer_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_retention(Tables(spark, base).store_invoices)


# --- what sells together -------------------------------------------------------------------

def albums_bought_together(lines: DataFrame, tracks: DataFrame, albums: DataFrame, k: int = 3, piece: int = 1000) -> DataFrame:
    """For each album, the ``k`` others that share the most invoices with it.

    The albums of an invoice with more than ``piece`` of them are dealt into
    pieces, each paired with the whole invoice in its own join group. Of an
    album's partners every task passes on its best ``k`` only, so no task holds
    all partners of a popular album.
    """
    sold = tracks.filter("album_id is not null").select("track_id", "album_id")
    baskets = unique_lines(lines.select("invoice_line_id", "invoice_id", "track_id")).join(sold, "track_id").select(
        "invoice_id", "album_id").distinct()
    sizes = baskets.groupBy("invoice_id").agg(F.ceil(F.count("*") / piece).cast("int").alias("pieces"))
    baskets = materialize(baskets.join(sizes, "invoice_id"))
    whole = baskets.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).drop("pieces")
    dealt = baskets.select("invoice_id", F.pmod(F.xxhash64("album_id"), F.col("pieces")).cast("int").alias("at"),
                           F.col("album_id").alias("other_album_id"))
    shared = (whole.join(dealt, ["invoice_id", "at"]).filter("album_id <> other_album_id")
              .groupBy("album_id", "other_album_id").agg(F.count("*").alias("num_invoices")))
    best = Window.partitionBy("album_id").orderBy(F.desc("num_invoices"), "other_album_id")
    top = shared.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k)
    titles = albums.select(F.col("album_id").alias("other_album_id"), F.col("title").alias("other_title"))
    return top.join(titles, "other_album_id", "left").select("album_id", "place", "other_album_id", "other_title", "num_invoices")


ALBUMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l.invoice_id, t.album_id FROM invoice_lines l JOIN catalog_tracks t USING (track_id) WHERE t.album_id IS NOT NULL),
p AS (SELECT x.album_id, y.album_id AS other_album_id, count(*) AS num_invoices
      FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.album_id <> y.album_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY album_id ORDER BY num_invoices DESC, other_album_id) AS INTEGER) AS place FROM p)
SELECT r.album_id, place, other_album_id, a.title AS other_title, num_invoices
FROM r LEFT JOIN catalog_albums a ON a.album_id = other_album_id WHERE place <= 3
"""


def albums_bought_together_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return albums_bought_together(t.invoice_lines, t.catalog_tracks, t.catalog_albums)
