"""Forecasts of the weeks that lie ahead, by the model form that did better before.

Two forms of the Holt-Winters model compete in each branch: additive trend with multiplicative
season, and the reverse. The one whose forecast came closer to the held-out weeks is fitted
again on all weeks, so the forecast starts where the series ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcast.operators import forecast as fc
from reefcast.operators import holt_winters as hw
from reefcast.operators.series import OK, split_series, weekly_series
from reefcast.storage import materialize, read_current, write_table

FORMS = (
    fc.ModelForm(trend_form=hw.ADD, season_form=hw.MUL, season_period=13),
    fc.ModelForm(trend_form=hw.MUL, season_form=hw.ADD, season_period=50),
)
NO_FORM = "no_form"
OUTLOOK_SCHEMA = "branch_id bigint, step int, week_end date, predicted double, trend_form string, error double, other_error double, status string"


def form_errors(branches: DataFrame, filled: DataFrame, forms: tuple[fc.ModelForm, ...] = FORMS) -> DataFrame:
    """One row per branch and form: its settings, status and mean absolute holdout error.

    `error` is null unless the form was fitted and all weeks of the branch are above 0.
    """
    positive = filled.groupBy("branch_id").agg((F.min("value") > 0).alias("positive"))
    out = None
    for form in forms:
        result = fc.forecast(branches, filled, form, series_written=True)
        held_out = result.rows.where((F.col("part") == "holdout") & F.col("predicted").isNotNull())
        error = held_out.groupBy("branch_id").agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("error"))
        one = result.models.join(positive, "branch_id", "left").join(error, "branch_id", "left").select(
            "branch_id", "trend_form", "season_form", "season_period", "horizon", "status",
            F.when((F.col("status") == OK) & F.col("positive"), F.col("error")).alias("error"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def forecast_coming_weeks(branches: DataFrame, ledger: DataFrame, out_dir: str, forms: tuple[fc.ModelForm, ...] = FORMS) -> DataFrame:
    """Write the tables `form_errors` and `forecast` below `out_dir` and return the forecast.

    It has a row for each branch and week ahead, up to the branch's horizon. `error` belongs to
    the chosen form, `other_error` to the next best; of equal errors the additive trend wins.
    Branches that no form can forecast have one row with step 0 and the status `no_form`.
    """
    spark, out = ledger.sparkSession, out_dir.rstrip("/")
    filled = materialize(weekly_series(ledger))
    write_table(form_errors(branches, filled, forms), f"{out}/form_errors")
    errors = read_current(spark, f"{out}/form_errors").where(F.col("error").isNotNull())
    settings = ("error", "trend_form", "season_form", "season_period", "horizon")
    ranked = errors.groupBy("branch_id").agg(F.array_sort(F.collect_list(F.struct(*settings))).alias("forms"))
    chosen = ranked.select("branch_id", F.col("forms")[0].alias("own"), F.get("forms", F.lit(1))["error"].alias("other_error"))
    chosen = materialize(chosen.select("branch_id", "own.*", "other_error"))
    weeks = split_series(filled, train_fraction=1.0)
    models = materialize(fc.fit_models(weeks, chosen.select("branch_id", *settings[1:]), train_fraction=1.0))
    ahead = fc.forecast_rows(weeks, models).where("part = 'horizon'").select("branch_id", "step", "week_end", "predicted")
    found = ahead.join(chosen, "branch_id").withColumn("status", F.lit(OK))
    names = [part.split()[0] for part in OUTLOOK_SCHEMA.split(", ")]
    none = branches.select("branch_id").join(chosen, "branch_id", "left_anti").select(
        "branch_id", F.lit(0).alias("step"), F.lit(NO_FORM).alias("status")
    )
    write_table(found.select(*names).unionByName(none, allowMissingColumns=True), f"{out}/forecast")
    return read_current(spark, f"{out}/forecast")
