"""Years in which a municipality's GDP trend changed course.

A series of log GDP is split into runs that each follow a straight line. More
runs fit better, so every break costs ``PENALTY``. The best of all splits is found
by dynamic programming over the few points of a member, inside native array
functions: the least cost of splitting the points from each place on, by number
of runs, and then the breaks from the front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.plans.modeling import best_yearly_pib
from silverbook.plans.silver import SilverTables
from silverbook.session import task_count

LEAST_POINTS = 4  # in a run
PENALTY = 0.05
TIE = 1e-9  # totals this close count as equal


def _moments(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Centred sums xx, xy and yy of the points between two running sums."""
    n, x, y = b["n"] - a["n"], b["x"] - a["x"], b["y"] - a["y"]
    return b["xx"] - a["xx"] - x * x / n, b["xy"] - a["xy"] - x * y / n, b["yy"] - a["yy"] - y * y / n


def trend_runs(yearly: DataFrame, most_years: int) -> DataFrame:
    """The best split of each series: ``municipio_id, segment, first_year, last_year, growth``.

    ``yearly (municipio_id, ano, x)`` has one row per member and year, at most
    ``most_years`` of them. Years without a positive value are skipped, and
    members with fewer than ``LEAST_POINTS`` others have no row. Of splits with
    equal costs, the one with fewer runs counts, then the one whose first
    different break is earlier.
    """
    dealt = yearly.where(F.col("x") > 0).repartition(task_count(yearly.sparkSession), "municipio_id")
    points = dealt.groupBy("municipio_id").agg(F.array_sort(F.collect_list(F.struct("ano", F.log("x").alias("y")))).alias("p"))
    points = points.withColumn("n", F.size("p")).where(F.col("n") >= LEAST_POINTS)

    # Years and logs count from the first point, so that sums lose no digits.
    def summed(sums: Column, p: Column) -> Column:
        last, x, y = F.element_at(sums, -1), (p["ano"] - F.col("p")[0]["ano"]).cast("double"), p["y"] - F.col("p")[0]["y"]
        parts = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
        return F.concat(sums, F.array(F.struct(*((last[k] + v).alias(k) for k, v in parts.items()))))

    zero = F.array(F.struct(*(F.lit(0.0).alias(k) for k in ("n", "x", "y", "xx", "xy", "yy"))))
    sums = points.withColumn("sums", F.aggregate("p", zero, summed))

    def residual(i: Column, j: Column) -> Column:
        xx, xy, yy = _moments(F.get("sums", i), F.get("sums", j))
        return F.when(j - i >= LEAST_POINTS, F.greatest(yy - xy * xy / xx, F.lit(0.0)))

    places = F.sequence(F.lit(0), F.col("n"))
    costs = sums.withColumn("cost", F.transform(places, lambda i: F.transform(places, lambda j: residual(i, j))))

    def cost(i: Column, j: Column) -> Column:
        return F.get(F.get("cost", i), j)

    def from_here(rest: Column, i: Column) -> Column:
        """Least cost of the points from ``i`` on in 1, 2, 3 ... runs, put before those of the later places."""

        def behind(runs: int) -> Column:
            return F.array_min(F.transform(places, lambda j: cost(i, j) + PENALTY + F.get(F.get(rest, j - i - 1), F.lit(runs - 1))))

        return F.concat(F.array(F.array(cost(i, F.col("n")), *map(behind, range(1, most_years // LEAST_POINTS)))), rest)

    none = F.array().cast("array<array<double>>")
    solved = costs.withColumn("least", F.aggregate(F.reverse(F.sequence(F.lit(0), F.col("n") - 1)), none, from_here))
    solved = solved.withColumn("limit", F.array_min(F.get("least", 0)) + TIE)
    runs = F.array_position(F.transform(F.get("least", 0), lambda c: F.coalesce(c <= F.col("limit"), F.lit(False))), True).cast("int")

    def next_break(state: Column, left: Column) -> Column:
        """Go on to the earliest place from which the points left can still be split within the limit."""
        at = F.element_at(state["breaks"], -1)
        fits = F.filter(places, lambda j: state["spent"] + cost(at, j) + PENALTY + F.get(F.get("least", j), left - 1) <= F.col("limit"))
        place = F.when(left == 0, F.col("n")).otherwise(F.get(fits, 0))
        return F.struct(F.concat(state["breaks"], F.array(place)).alias("breaks"), (state["spent"] + cost(at, place) + PENALTY).alias("spent"))

    start = F.struct(F.array(F.lit(0)).alias("breaks"), F.lit(0.0).alias("spent"))
    split = solved.withColumn("breaks", F.aggregate(F.reverse(F.sequence(F.lit(0), runs - 1)), start, next_break)["breaks"])

    def described(at: Column, k: Column) -> Column:
        end = F.get("breaks", k + 1)
        xx, xy, _ = _moments(F.get("sums", at), F.get("sums", end))
        return F.struct(
            (k + 1).alias("segment"), F.get("p", at)["ano"].alias("first_year"), F.get("p", end - 1)["ano"].alias("last_year"), F.expm1(xy / xx).alias("growth")
        )

    return split.select("municipio_id", F.inline(F.transform(F.slice("breaks", 1, F.size("breaks") - 1), described)))


def gdp_structural_breaks(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Runs of steady GDP growth of every municipality, with the growth rate of each.

    Of repeated values of a year, the greatest counts.
    """
    yearly = best_yearly_pib(tables, layout).withColumn("ano", (F.col("ano_id") + layout.first_year - 1).cast("int"))
    return trend_runs(yearly, len(layout.years))
