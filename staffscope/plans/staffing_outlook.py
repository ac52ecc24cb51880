"""Next school year's students, the staff they need, and who will have to be hired.

Students are counted up to the as-of day of each school year, so a year that is still
running compares with the past ones. No date after the as-of day plays a part.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.calendar import academic_year
from staffscope.operators.forecasting import YEARS_SEEN, forecast_next_year
from staffscope.plans.context import Context
from staffscope.plans.staff_reports import say_with_org
from staffscope.sources.scratch import stored

TESTED_YEARS = 3


def yearly_students(ctx: Context, place: str) -> DataFrame:
    """(place, x, y): distinct students per ``SchoolId`` or ``LEAId``, x years after the current school year.

    A student counts in every school year that an enrollment, begun by that year's
    as-of day, reached. Only the years that forecasts need are expanded.
    """
    month, now = ctx.settings.school_year_month, ctx.current_school_year
    entered = academic_year("EntryDate", month)
    late = F.add_months("EntryDate", 12 * (F.lit(now) - entered)) > F.lit(ctx.as_of)
    first = F.greatest(entered - now + late.cast("int"), F.lit(-TESTED_YEARS - YEARS_SEEN))
    last = F.least(F.coalesce(academic_year("ExitWithdrawDate", month) - now, F.lit(0)), F.lit(0))
    rows = ctx.current("enrollment").select("StudentUSI", "SchoolId", first.alias("first"), last.alias("last")).where("first <= last")
    if place != "SchoolId":
        places = ctx.org_dim.select(F.col("EducationOrganizationId").alias("SchoolId"), place)
        rows = rows.join(places, "SchoolId")
    return (rows.select(place, "StudentUSI", F.explode(F.sequence("first", "last")).alias("x")).distinct()
            .groupBy(place, "x").agg(F.count(F.lit(1)).alias("y")))


def enrollment_forecast(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Next school year's students per school, by the method that did best on the last three years.

    ``LastStudents`` are those of the current school year up to the as-of day;
    ``ForecastStudents`` are expected a year later. Schools without students in recent
    years are left out.
    """
    ctx = Context(spark, sf_dir, as_of)
    found = forecast_next_year(stored(yearly_students(ctx, "SchoolId"), "yearly-students"), ["SchoolId"], TESTED_YEARS)
    return found.select("SchoolId", F.lit(ctx.current_school_year + 1).alias("ForecastYear"), F.col("Latest").alias("LastStudents"),
                        F.col("Forecast").alias("ForecastStudents"), "Method")


def _stays(ctx: Context) -> DataFrame:
    """(LEAId, StaffClassificationDescriptorId, x, staff, stayed): who was still there the year after."""
    group = ["LEAId", "StaffClassificationDescriptorId"]
    people = (say_with_org(ctx).where("LEAId is not null").groupBy(*group, "StaffUSI")
              .agg(F.collect_set(F.col("SchoolYearStart") - ctx.current_school_year).alias("years")))
    return (people.select(*group, "years", F.explode("years").alias("x")).where("x <= 0")
            .groupBy(*group, "x").agg(F.count(F.lit(1)).alias("staff"), F.count(F.when(F.array_contains("years", F.col("x") + 1), 1)).alias("stayed")))


def expected_stays(stays: DataFrame) -> DataFrame:
    """(LEAId, StaffClassificationDescriptorId, CurrentStaff, ExpectedStaying) of the groups with staff in year 0.

    The share that stays is that of the group's classification, or of all staff, over
    the last year or the last three: whichever came closest for the latest year known.
    """
    known = stays.where("x < 0")
    # The classifications are a fixed list of codes and the years are ten, so these tables stay small.
    by_class = known.groupBy("StaffClassificationDescriptorId", "x").agg(F.sum("staff").alias("staff"), F.sum("stayed").alias("stayed"))
    of_all = known.groupBy("x").agg(F.sum("staff").alias("staff"), F.sum("stayed").alias("stayed")).collect()

    def overall(year: int, span: int):
        seen = [r for r in of_all if year - span <= r.x < year]
        return sum(r.stayed for r in seen) / sum(r.staff for r in seen) if seen else None

    def shares(year: int) -> DataFrame:
        columns = []
        for span in (1, 3):
            within = (F.col("x") < year) & (F.col("x") >= year - span)
            columns.append((F.sum(F.when(within, F.col("stayed"))) / F.sum(F.when(within, F.col("staff")))).alias(f"class_{span}"))
        return by_class.groupBy("StaffClassificationDescriptorId").agg(*columns)

    def estimates(year: int) -> dict[str, F.Column]:
        every = {f"all_{span}": F.lit(overall(year, span)).cast("double") for span in (1, 3)}
        own = {f"class_{span}": F.coalesce(F.col(f"class_{span}"), every[f"all_{span}"]) for span in (1, 3)}
        # Without any past year everyone is expected to stay.
        return {name: F.col("staff") * F.coalesce(share, F.lit(1.0)) for name, share in (own | every).items()}

    def of_year(year: int) -> DataFrame:
        return stays.where(F.col("x") == year).join(shares(year), "StaffClassificationDescriptorId", "left")

    errors = of_year(-1).agg(*[F.sum(F.abs(e - F.col("stayed"))).alias(name) for name, e in estimates(-1).items()]).first().asDict()
    best = min(errors, key=lambda name: errors[name] or 0.0)
    return of_year(0).select("LEAId", "StaffClassificationDescriptorId", F.col("staff").alias("CurrentStaff"), estimates(0)[best].alias("ExpectedStaying"))


def hiring_plan_next_year(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Staff to hire per district and classification for the students expected next school year.

    Staff needed grow or shrink with the district's students; staff expected to stay are
    taken off. Both forecasts are chosen by how they would have done in past years.
    """
    ctx = Context(spark, sf_dir, as_of)
    staff = expected_stays(stored(_stays(ctx), "yearly-stays"))
    students = forecast_next_year(stored(yearly_students(ctx, "LEAId"), "yearly-students"), ["LEAId"], TESTED_YEARS)
    plan = staff.join(students, "LEAId", "left").select(
        "LEAId", "StaffClassificationDescriptorId", "CurrentStaff", F.coalesce("Latest", F.lit(0)).alias("CurrentStudents"),
        F.coalesce("Forecast", F.lit(0.0)).alias("ExpectedStudents"), "ExpectedStaying")
    needed = F.when(F.col("CurrentStudents") > 0, F.col("CurrentStaff") * F.col("ExpectedStudents") / F.col("CurrentStudents"))
    return (plan.withColumn("StaffNeeded", F.coalesce(needed, F.col("CurrentStaff").cast("double")))
            .withColumn("ToHire", F.greatest(F.col("StaffNeeded") - F.col("ExpectedStaying"), F.lit(0.0))))
