"""Forecasts and predictive models over the snapshots.

* staff_flow_projection: district staff counts carried forward through the
  observed year-to-year transition shares plus average entrants, one
  distributed join and aggregation per projected year.
* staff_exit_model: logistic regression (Spark ML) of leaving the data next
  year, trained on past person-years, checked on the latest labelled year
  and applied to current staff.
* vacancy_duration_model: gradient-boosted trees (Spark ML) of days a posting
  stays open, checked on a held-out share and applied to open postings.

Race is deliberately not a model feature.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.calendar import academic_month_number, academic_year, age_on
from staffscope.operators.dimensions import codes
from staffscope.plans.context import Context
from staffscope.plans.staff_reports import say_with_org
from staffscope.sources.scratch import stored


# Staff flow projection ---------------------------------------------------------

def build_staff_flow_projection(ctx: Context, horizon: int = 5) -> DataFrame:
    """District staff counts projected ``horizon`` years ahead from observed flows.

    Transition shares P(f -> t) are persons in district f in year Y found in
    district t in Y + 1, over persons in f in Y, pooled over all
    observed years; leaving the data is the missing share. Entrants of a
    district are persons there in Y + 1 with no row in Y, averaged over the
    same years. S(k+1, t) = sum_f S(k, f) P(f -> t) + E(t).
    """
    y0 = ctx.current_school_year
    pd_ = (say_with_org(ctx.whole_history).where(F.col("LEAId").isNotNull())
           .select("StaffUSI", "SchoolYearStart", "LEAId").distinct())
    first_year = pd_.agg(F.min("SchoolYearStart")).first()[0]
    transitions = max(1, y0 - (y0 if first_year is None else first_year))
    window = pd_.where(F.col("SchoolYearStart") < y0)
    nxt = pd_.select("StaffUSI", (F.col("SchoolYearStart") - 1).alias("SchoolYearStart"),
                     F.col("LEAId").alias("ToLEAId"))
    base = window.groupBy("LEAId").agg(F.count(F.lit(1)).alias("__base"))
    moves = (window.join(nxt, ["StaffUSI", "SchoolYearStart"], "inner")
             .groupBy("LEAId", "ToLEAId").agg(F.count(F.lit(1)).alias("__moved")))
    shares = (moves.join(base, "LEAId")
              .select(F.col("LEAId").alias("FromLEAId"), "ToLEAId",
                      (F.col("__moved") / F.col("__base")).alias("__p")))
    present = pd_.select("StaffUSI", "SchoolYearStart").distinct()
    entrants = (pd_.where((F.col("SchoolYearStart") > y0 - transitions) & (F.col("SchoolYearStart") <= y0))
                .join(present.select("StaffUSI", (F.col("SchoolYearStart") + 1).alias("SchoolYearStart")),
                      ["StaffUSI", "SchoolYearStart"], "left_anti")
                .groupBy("LEAId").agg((F.count(F.lit(1)) / F.lit(transitions)).alias("__entrants")))
    state = (pd_.where(F.col("SchoolYearStart") == y0).groupBy("LEAId")
             .agg(F.count(F.lit(1)).cast("double").alias("ProjectedStaff")))
    districts = (state.select("LEAId").unionByName(entrants.select("LEAId"))
                 .unionByName(shares.select(F.col("ToLEAId").alias("LEAId"))).distinct())
    frames = [state.withColumn("YearsAhead", F.lit(0))]
    current = state
    for k in range(1, horizon + 1):
        carried = (current.join(shares, current.LEAId == shares.FromLEAId)
                   .groupBy(F.col("ToLEAId").alias("LEAId"))
                   .agg(F.sum(F.col("ProjectedStaff") * F.col("__p")).alias("__carried")))
        current = (districts.join(carried, "LEAId", "left").join(entrants, "LEAId", "left")
                   .select("LEAId", (F.coalesce("__carried", F.lit(0.0))
                                     + F.coalesce("__entrants", F.lit(0.0))).alias("ProjectedStaff")))
        if k % 2 == 0:
            current = stored(current, "projected-staff")
        frames.append(current.withColumn("YearsAhead", F.lit(k)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("LEAId", F.col("YearsAhead").cast("int"),
                      (F.lit(y0) + F.col("YearsAhead")).cast("int").alias("SchoolYearStart"), "ProjectedStaff")


# Staff exit model --------------------------------------------------------------

def staff_year_features(ctx: Context) -> DataFrame:
    """One row per (person, year) with model features and the label.

    A past year is seen as on the as-of date's day of that school year: only
    assignments running on that day count, and no feature uses a date after it.
    Label: 1 when the person has no assignment running on that day a year later.
    """
    s = ctx.settings
    day = F.add_months(F.lit(ctx.as_of), 12 * (F.col("SchoolYearStart") - ctx.current_school_year))
    running = (F.col("BeginDate") <= day) & (F.col("EndDate").isNull() | (F.col("EndDate") >= day))
    classes = codes(ctx.table("descriptor"), "CodeValue", "__class")
    per_year = (say_with_org(ctx.whole_history).where(running)
                .join(classes, F.col("StaffClassificationDescriptorId") == F.col("DescriptorId"), "left")
                .groupBy("StaffUSI", "SchoolYearStart")
                .agg(F.countDistinct("EducationOrganizationId").alias("Organizations"),
                     F.max(F.col("NewHire").cast("int")).alias("NewHire"),
                     F.min(F.coalesce("__class", F.lit("unknown"))).alias("Classification"),
                     F.max(F.coalesce(F.col("OrganizationKind") == "School", F.lit(False)).cast("int")).alias("AtSchool")))
    career = (ctx.current("staff_assignment").groupBy("StaffUSI")
              .agg(F.min(academic_year("BeginDate", s.staff_first_year_month)).alias("__start")))
    person = ctx.table("staff").select("StaffUSI", "BirthDate", "YearsOfPriorTeachingExperience")
    issued = ctx.distinct("staff_credential").groupBy("StaffUSI").agg(F.collect_list("IssuanceDate").alias("__issued"))
    nxt = per_year.select("StaffUSI", (F.col("SchoolYearStart") - 1).alias("SchoolYearStart"),
                          F.lit(0).alias("__stays"))
    return (per_year.join(career, "StaffUSI", "left").join(person, "StaffUSI", "left")
            .join(issued, "StaffUSI", "left").join(nxt, ["StaffUSI", "SchoolYearStart"], "left")
            .withColumn("__day", day)
            .select("StaffUSI", "SchoolYearStart", "Organizations", "NewHire", "Classification", "AtSchool",
                    F.coalesce((F.col("SchoolYearStart") - F.col("__start")).cast("double"), F.lit(0.0)).alias("Tenure"),
                    F.coalesce(age_on("BirthDate", "__day").cast("double"), F.lit(45.0)).alias("Age"),
                    F.col("BirthDate").isNull().cast("int").alias("AgeMissing"),
                    F.coalesce(F.col("YearsOfPriorTeachingExperience").cast("double"), F.lit(0.0)).alias("Experience"),
                    F.greatest(F.size(F.filter("__issued", lambda d: d <= F.col("__day"))), F.lit(0))
                    .cast("double").alias("Credentials"),
                    F.when(F.col("__stays").isNull(), 1.0).otherwise(0.0).alias("label")))


_EXIT_NUMERIC = ["Organizations", "NewHire", "AtSchool", "Tenure", "Age", "AgeMissing", "Experience", "Credentials"]


def build_staff_exit_model(ctx: Context) -> DataFrame:
    """Risk of leaving within a year for each current staff member.

    Trains on person-years before the last labelled year, reports the area
    under the ROC curve on that held-out year, and scores the current year.
    """
    y0 = ctx.current_school_year
    feats = staff_year_features(ctx)
    train = feats.where(F.col("SchoolYearStart") < y0 - 1)
    holdout = feats.where(F.col("SchoolYearStart") == y0 - 1)
    current = feats.where(F.col("SchoolYearStart") == y0)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="Classification", outputCol="__cls_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["__cls_idx"], outputCols=["__cls_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*_EXIT_NUMERIC, "__cls_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        model.transform(holdout))
    scored = model.transform(current)
    return scored.select("StaffUSI", "SchoolYearStart",
                         vector_to_array("probability")[1].alias("ExitRisk"),
                         F.lit(float(auc)).alias("HoldoutAUC"))


# Vacancy duration model --------------------------------------------------------

POSTINGS_PER_TASK = 100_000


def posting_features(ctx: Context, postings: DataFrame) -> DataFrame:
    """``postings`` with what is known on the day of posting, and the days open of closed ones as ``label``."""
    leas = ctx.org_dim.select("EducationOrganizationId", F.col("LEAId").cast("string").alias("District"))
    return (postings.where(F.col("DatePosted").isNotNull()).join(leas, "EducationOrganizationId", "left")
            .withColumns({
                "Organization": F.col("EducationOrganizationId").cast("string"),
                "District": F.coalesce("District", F.lit("unknown")),
                "Classification": F.coalesce(F.col("StaffClassificationDescriptorId").cast("string"), F.lit("unknown")),
                "Subjects": F.coalesce(F.col("AcademicSubjectDescriptorIds").cast("array<string>"), F.array().cast("array<string>")),
                "PostingMonth": academic_month_number("DatePosted", ctx.settings.hiring_year_month).cast("string"),
                "label": F.when(F.col("DatePostingRemoved") >= F.col("DatePosted"),
                                F.datediff("DatePostingRemoved", "DatePosted").cast("double"))}))


def build_vacancy_duration_model(ctx: Context, seed: int = 42, organization_features: int = 256) -> DataFrame:
    """Predicted days open for each open posting, with held-out errors.

    Learns from the closed postings of the recruiting system (``position_history``).
    Gradient-boosted trees of the logarithm of days compete against the constant
    median on a validation share; the winner is refitted on all training postings
    and scored on a held-out fifth. Shares go by a hash of the posting id, so they
    are the same in every run. Organizations and districts are hashed into
    ``organization_features`` features, however many there are. HoldoutMAE is the
    chosen model's error, BaselineMAE the constant median's, and Model names the choice.
    """
    history = ctx.spark.read.parquet(ctx.ex.path("position_history")).where(F.col("DatePostingRemoved") <= F.lit(ctx.as_of))
    closed = stored(posting_features(ctx, history).where(F.col("label").isNotNull())
                    .withColumn("log_days", F.log1p("label")).withColumn("share", F.pmod(F.xxhash64("PostingId", F.lit(seed)), F.lit(25))), "closed-postings")
    # Feature vectors take far more room than the file they come from, so its rows are dealt out evenly.
    closed = closed.repartition(closed.count() // POSTINGS_PER_TASK + 1, "PostingId")
    open_now = posting_features(ctx, ctx.current("open_position").where(F.col("DatePostingRemoved").isNull()))
    test, train = closed.where("share < 5"), closed.where("share >= 5")
    validation, fit_part = train.where("share < 9"), train.where("share >= 9")
    coded = ["Classification", "PostingMonth"]

    def pipeline() -> Pipeline:
        return Pipeline(stages=[
            FeatureHasher(inputCols=["Organization", "District"], outputCol="__places", numFeatures=organization_features),
            *[StringIndexer(inputCol=c, outputCol=f"__{c}_idx", handleInvalid="keep") for c in coded],
            OneHotEncoder(inputCols=[f"__{c}_idx" for c in coded], outputCols=[f"__{c}_vec" for c in coded], handleInvalid="keep"),
            CountVectorizer(inputCol="Subjects", outputCol="__subjects", binary=True),
            VectorAssembler(inputCols=["__places", *[f"__{c}_vec" for c in coded], "__subjects"], outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="log_days", maxIter=30, maxDepth=4, seed=seed),
        ])

    def median_of(df: DataFrame) -> float:
        return float(df.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY label)")).first()[0])

    def mae(df: DataFrame, prediction: F.Column) -> float:
        return float(df.agg(F.avg(F.abs(F.col("label") - prediction))).first()[0])

    trees_val = mae(pipeline().fit(fit_part).transform(validation), F.expm1("prediction"))
    const_val = mae(validation, F.lit(median_of(fit_part)))
    median = median_of(train)
    baseline = mae(test, F.lit(median))
    if trees_val < const_val:
        model = pipeline().fit(train)
        holdout = mae(model.transform(test), F.expm1("prediction"))
        scored, name = model.transform(open_now).withColumn("prediction", F.expm1("prediction")), "gradient_boosted_trees"
    else:
        holdout, scored, name = baseline, open_now.withColumn("prediction", F.lit(median)), "median"
    return scored.select(
        "EducationOrganizationId", "RequisitionNumber", "DatePosted",
        F.greatest(F.lit(0.0), F.col("prediction")).alias("PredictedDays"),
        F.lit(name).alias("Model"), F.lit(holdout).alias("HoldoutMAE"), F.lit(baseline).alias("BaselineMAE"))


def _job(builder):
    def job(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
        return builder(Context(spark, sf_dir, as_of))
    job.__name__ = builder.__name__.removeprefix("build_")
    job.__doc__ = builder.__doc__
    return job


staff_flow_projection = _job(build_staff_flow_projection)
staff_exit_model = _job(build_staff_exit_model)
vacancy_duration_model = _job(build_vacancy_duration_model)
