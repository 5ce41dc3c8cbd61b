"""A/A tests: split each proposed experiment's users and compare the arms before any treatment.

Neither arm is treated, so a sample ratio mismatch or a significant result indicates a design flaw,
such as a few users with very high session counts.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.distributions import two_sided_p_value
from footfall.functions.exact import amount_sum, ratio
from footfall.functions.proportions import DEFAULT_ALPHA, difference_test
from footfall.functions.steps import step_counts, sum_counts
from footfall.operators.joins import skew_aware_join
from footfall.operators.statistics.experiments import AUDIENCE, sessions_by_step
from footfall.operators.statistics.rates import holm_adjust

ARMS = ("a", "b")


def user_arm(
    experiment_id_col: str = "experiment_id", user_id_col: str = "user_id"
) -> Column:
    """Assign an arm by hashing the experiment and user ids, so new data never reassigns a user."""
    digest = F.md5(
        F.concat(F.col(experiment_id_col).cast("string"), F.lit("|"), user_id_col)
    )
    return F.when(digest < "8", ARMS[0]).otherwise(ARMS[1])


def assign_arms(funnel: DataFrame, backlog: DataFrame) -> DataFrame:
    """Return each experiment's eligible users with their ``arm``, funnel counts and revenue."""
    user_totals = funnel.groupBy("user_id", *AUDIENCE).agg(
        *step_counts(), amount_sum("session_revenue").alias("revenue")
    )
    # A session matches an audience if each field equals the session's value or is null (wildcard).
    field_options = [
        (F.col(name), F.lit(None).cast("string").alias(name)) for name in AUDIENCE
    ]
    audiences = F.array_distinct(
        F.array(*(F.struct(*fields) for fields in product(*field_options)))
    )
    audience_key = F.struct(*AUDIENCE).alias("audience")
    experiments = backlog.select("experiment_id", "from_step", "to_step", audience_key)
    return (
        skew_aware_join(
            user_totals.withColumn("audience", F.explode(audiences)),
            experiments,
            "audience",
        )
        .withColumn("entrants", F.try_element_at(sessions_by_step(), "from_step"))
        .withColumn("completers", F.try_element_at(sessions_by_step(), "to_step"))
        .groupBy("experiment_id", "user_id")
        .agg(
            user_arm().alias("arm"),
            *sum_counts(["sessions", "entrants", "completers", "revenue"]),
        )
    )


def analyze_arms(
    assignments: DataFrame, backlog: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Test each experiment's split and conversion rates, with Holm's correction across the backlog."""
    metric_cols = {"users": "user", "n": "entrants", "successes": "completers"}

    def sum_for_arm(column: str, arm: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("arm") == arm, F.col(column))))

    counts = {
        f"{name}_{arm}": sum_for_arm(column, arm)
        for name, column in metric_cols.items()
        for arm in ARMS
    }
    revenue = {
        f"revenue_per_session_{arm}": ratio(
            sum_for_arm("revenue", arm), sum_for_arm("sessions", arm)
        )
        for arm in ARMS
    }
    arm_totals = (
        assignments.withColumn("user", F.lit(1))
        .unionByName(backlog.select("experiment_id"), allowMissingColumns=True)
        .groupBy("experiment_id")
        .agg(*alias_columns(**counts, **revenue))
    )
    users_a, users_b, n_a, n_b, successes_a, successes_b = map(F.col, counts)
    test_cols = difference_test(successes_a, n_a, successes_b, n_b, alpha)
    del test_cols["relative_lift"]
    split_z_score = ratio(users_b - users_a, F.sqrt(users_a + users_b))
    return holm_adjust(arm_totals.withColumns(test_cols), [], alpha).select(
        *(
            "experiment_id",
            users_a,
            users_b,
            two_sided_p_value(split_z_score).alias("split_p_value"),
        ),
        *(
            n_a,
            n_b,
            successes_a,
            successes_b,
            *test_cols,
            "p_adjusted",
            "significant",
            *revenue,
        ),
    )
