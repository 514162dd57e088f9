"""HR queries over ``hr_staff``: one row per worker with nested ``titles`` and ``bonuses`` lists.

A title or bonus of the source system is one list element. Per-worker lists
are short, so list work (summing bonuses, picking null amounts) is done with
higher-order functions inside the row, and only titles are exploded into rows
where a query asks for one row per title.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.sources.tables import Tables

SECONDS_PER_YEAR = 31_536_000  # a 365-day year


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by one space; null when either part is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def bonus_total(bonuses: str = "bonuses") -> Column:
    """Sum of non-null bonus amounts of the list; null when no amount is non-null."""
    amounts = F.filter(F.col(bonuses), lambda b: b["bonus_amount"].isNotNull())
    return F.when(F.coalesce(F.size(amounts), F.lit(0)) == 0, F.lit(None).cast("long")).otherwise(
        F.aggregate(amounts, F.lit(0).cast("long"), lambda acc, b: acc + b["bonus_amount"]))


def titles_of(staff: DataFrame, *cols: str) -> DataFrame:
    """One row per (worker, title element); a null or empty list gives no row."""
    return staff.select(*cols, F.explode("titles").alias("_t")).withColumn(
        "worker_title", F.col("_t.worker_title")).drop("_t")


def bonus_sums(staff: DataFrame) -> DataFrame:
    """Total bonus per worker with at least one bonus element (the compensation view)."""
    return (staff.filter(F.coalesce(F.size("bonuses"), F.lit(0)) > 0)
            .select("worker_id", bonus_total().alias("Sum")))


BONUS_SUMS_SQL = """
SELECT worker_id, CAST((SELECT sum(b.bonus_amount) FROM unnest(bonuses) AS u(b)) AS BIGINT) AS "Sum"
FROM hr_staff WHERE len(bonuses) > 0
"""


def high_earner_count(staff: DataFrame, department: str = "HR", limit: int = 250_000) -> DataFrame:
    """Distinct workers of ``department`` (exact match) earning strictly more than ``limit``."""
    return (staff.filter((F.col("department") == department) & (F.col("salary") > limit))
            .agg(F.countDistinct("worker_id").alias("num_workers")))


HIGH_EARNER_COUNT_SQL = """
SELECT count(DISTINCT worker_id) AS num_workers FROM hr_staff WHERE department = 'HR' AND salary > 250000
"""


def below_average_pay(staff: DataFrame) -> DataFrame:
    """Workers paid below the mean salary, one row per title; the mean ignores titles.

    The mean is a scalar subquery, computed once and compared per row.
    """
    mean_salary = staff.agg(F.avg("salary")).scalar()
    below = staff.filter(F.col("salary") < mean_salary)
    return titles_of(below, "worker_id", "last_name", "department").select(
        "worker_id", "last_name", "worker_title", "department")


BELOW_AVERAGE_PAY_SQL = """
SELECT worker_id, last_name, t.worker_title, department
FROM hr_staff, unnest(titles) AS u(t)
WHERE salary < (SELECT avg(salary) FROM hr_staff)
"""


def department_pay(staff: DataFrame) -> DataFrame:
    """Mean salary and head count per department, departments compared exactly."""
    return staff.groupBy("department").agg(F.avg("salary").alias("AvgSal"),
                                            F.count(F.lit(1)).alias("Num"))


DEPARTMENT_PAY_SQL = """
SELECT department, avg(salary) AS "AvgSal", count(*) AS "Num" FROM hr_staff GROUP BY department
"""


def monthly_compensation(staff: DataFrame) -> DataFrame:
    """(salary + all bonuses) div 12 per worker and title; bonuses are summed before titles attach."""
    with_bonus = staff.select("worker_id", "first_name", "last_name", "salary", "titles",
                              F.coalesce(bonus_total(), F.lit(0).cast("long")).alias("_bonus"))
    rows = titles_of(with_bonus, "worker_id", "first_name", "last_name", "salary", "_bonus")
    return rows.select(
        "worker_id", full_name().alias("Name"), "worker_title",
        F.expr("(salary + _bonus) div 12").cast("long").alias("MonthlyComp"))


MONTHLY_COMPENSATION_SQL = """
SELECT worker_id, first_name || ' ' || last_name AS "Name", t.worker_title,
  CAST(trunc((salary + coalesce((SELECT sum(b.bonus_amount) FROM unnest(bonuses) AS v(b)), 0)) / 12) AS BIGINT)
    AS "MonthlyComp"
FROM hr_staff, unnest(titles) AS u(t)
"""


def staff_without_bonus(staff: DataFrame) -> DataFrame:
    """Upper-case names of workers without a bonus: one row for an empty list, one per null amount."""
    marks = F.when(F.coalesce(F.size("bonuses"), F.lit(0)) == 0, F.array(F.lit(1))).otherwise(
        F.transform(F.filter("bonuses", lambda b: b["bonus_amount"].isNull()), lambda b: F.lit(1)))
    return staff.select("worker_id", F.upper(full_name()).alias("Full_Name"), F.explode(marks).alias("_m")).drop("_m")


STAFF_WITHOUT_BONUS_SQL = """
SELECT worker_id, upper(first_name || ' ' || last_name) AS "Full_Name" FROM hr_staff
WHERE bonuses IS NULL OR len(bonuses) = 0
UNION ALL
SELECT worker_id, upper(first_name || ' ' || last_name) FROM hr_staff, unnest(bonuses) AS u(b)
WHERE b.bonus_amount IS NULL
"""


def manager_names(staff: DataFrame, word: str = "manager") -> DataFrame:
    """Full names per title element containing ``word`` in any letter case."""
    rows = titles_of(staff, "worker_id", "first_name", "last_name")
    return (rows.filter(F.col("worker_title").ilike(f"%{word}%"))
            .select("worker_id", full_name().alias("Full_Name"), "worker_title"))


MANAGER_NAMES_SQL = """
SELECT worker_id, first_name || ' ' || last_name AS "Full_Name", t.worker_title
FROM hr_staff, unnest(titles) AS u(t) WHERE t.worker_title ILIKE '%manager%'
"""

DEFAULT_AS_OF = _dt.datetime(2026, 1, 1)


def average_staff_age(staff: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean age in whole 365-day years at ``as_of`` (ages truncated before averaging).

    Both times are wall-clock times without a zone, so the difference does not
    depend on the session time zone.
    """
    as_of_ntz = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", F.col("birth_date").cast("timestamp_ntz"), as_of_ntz)
    age = (seconds / F.lit(SECONDS_PER_YEAR)).cast("long")
    return (staff.filter(F.col("birth_date").isNotNull())
            .agg(F.avg(age).alias("average_age")))


AVERAGE_STAFF_AGE_SQL = """
SELECT avg(CAST(trunc(epoch(TIMESTAMP '2026-01-01 00:00:00' - birth_date) / 31536000) AS BIGINT)) AS average_age
FROM hr_staff WHERE birth_date IS NOT NULL
"""


def bonus_sums_job(spark: SparkSession, base: str) -> DataFrame:
    """Register the bonus totals as the temporary view ``bonus_sums`` and return the view."""
    bonus_sums(Tables(spark, base).hr_staff).createOrReplaceTempView("bonus_sums")
    return spark.table("bonus_sums")


def high_earner_count_job(spark: SparkSession, base: str) -> DataFrame:
    return high_earner_count(Tables(spark, base).hr_staff)


def below_average_pay_job(spark: SparkSession, base: str) -> DataFrame:
    return below_average_pay(Tables(spark, base).hr_staff)


def department_pay_job(spark: SparkSession, base: str) -> DataFrame:
    return department_pay(Tables(spark, base).hr_staff)


def monthly_compensation_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_compensation(Tables(spark, base).hr_staff)


def staff_without_bonus_job(spark: SparkSession, base: str) -> DataFrame:
    return staff_without_bonus(Tables(spark, base).hr_staff)


def manager_names_job(spark: SparkSession, base: str) -> DataFrame:
    return manager_names(Tables(spark, base).hr_staff)


def average_staff_age_job(spark: SparkSession, base: str) -> DataFrame:
    return average_staff_age(Tables(spark, base).hr_staff)
