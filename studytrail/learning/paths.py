"""Students' paths through the activities they engaged with, and what tends to follow what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
)

from studytrail.functions.columns import all_not_null, union_by_name
from studytrail.learning.classifier import EvaluationResult
from studytrail.models.marts import outcome_conditions, prompted_engagement
from studytrail.operators.joins import null_safe_join, null_safe_merge_join
from studytrail.operators.linear import solve_fixed_point
from studytrail.operators.lookups import materialize_lookup
from studytrail.operators.neighbours import with_neighbour, with_row_number
from studytrail.operators.ranking import with_running_total
from studytrail.operators.skew import Slicing, infer_slicing, auto_slicing
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import materialize, materialize_and_measure
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs

# A student's last two stops, and each stop with its distance from the next one to come.
_CONTEXT_KEY = ["last_id", "previous_id"]
_ORIGIN_KEY = ["activity_id", "distance"]


@auto_slicing
def build_student_paths(
    logs: Logs, rules: Rules = DEFAULT_RULES, *, slicing: Slicing
) -> DataFrame:
    """Each activity that a student watched, quizzed or submitted, as a stop on their path.

    ``from_end`` is 1 at the last stop. ``ahead`` holds the next two activities, null past the end.
    """
    outcome = outcome_conditions(rules)
    is_engaged = (
        outcome["watched"] | outcome["quiz_completed"] | outcome["project_submitted"]
    )
    stops = prompted_engagement(logs, rules, slicing=slicing).where(is_engaged)
    stops = stops.select(*STUDENT_ACTIVITY_KEY, "window_start_ts")
    if slicing.is_needed:
        # An account that is busy in the logs seldom has too many stops for one task.
        stops = materialize(stops)
        slicing = infer_slicing(stops)
    in_time = {"time": "window_start_ts", "slicing": slicing}
    stops = with_neighbour(stops, **in_time, value="activity_id", alias="next_id")
    stops = with_neighbour(stops, **in_time, value="next_id", alias="next_but_one_id")
    return with_row_number(
        stops, [desc("window_start_ts")], "from_end", slicing=slicing
    ).select(
        *STUDENT_ACTIVITY_KEY,
        "from_end",
        array("next_id", "next_but_one_id").alias("ahead"),
    )


def compute_follow_on_values(paths: DataFrame, discount: float = 0.85) -> DataFrame:
    """The discounted expected number of further engaged activities after each activity."""
    moves = materialize(
        paths.groupBy("activity_id", col("ahead")[0].alias("other")).count()
    )
    visits = moves.groupBy("activity_id").agg(
        F.sum("count").alias("students"),
        F.sum(when(all_not_null("other"), 0).otherwise(col("count"))).alias(
            "path_ends"
        ),
    )
    chance = when(all_not_null("other"), col("count") / col("students")).otherwise(0.0)
    terms = null_safe_join(moves, visits, ["activity_id"]).select(
        col("activity_id").alias("node"),
        "other",
        chance.alias("constant"),
        (discount * chance).alias("weight"),
    )
    return visits.join(
        solve_fixed_point(terms).toDF("activity_id", "follow_on_value"), "activity_id"
    )


def recommend_with_hold_out(paths: DataFrame, places: int = 5) -> EvaluationResult:
    """Hide the last stop of each path of three or more, and recommend what should come there.

    An activity scores by how often it follows the student's last two remaining stops on the paths
    of all students. Activities that are no such habit come after those, the most popular first.
    The quality compares the hit rate with that of recommending by popularity alone.
    """
    paths, size = materialize_and_measure(
        paths, students=count_if(col("from_end") == 3)
    )
    held_out = paths.where("from_end = 3").select(
        "student_id", col("ahead")[1].alias("held_out_activity_id")
    )
    is_tested = all_not_null("held_out_activity_id")
    known = materialize(
        null_safe_merge_join(paths, held_out, ["student_id"], "left")
        .withColumn("from_end", col("from_end") - is_tested.cast("int"))
        .where("from_end > 0")
    )
    tested = known.where(is_tested)
    student = ["student_id", "held_out_activity_id"]
    wishes, most = materialize_and_measure(
        tested.groupBy(student).agg(
            expr("max(if(from_end = 1, activity_id, NULL)) AS last_id"),
            expr("max(if(from_end = 2, activity_id, NULL)) AS previous_id"),
            # However many of the best offers a student has taken, ``places`` remain among so many.
            (count("*") + places).alias("wanted"),
        ),
        wanted=F.max("wanted"),
    )
    stops = with_running_total(
        known.groupBy("activity_id").count(), [], [desc("count"), "activity_id"]
    )
    popular = materialize(
        stops.select("activity_id", col("running_total").alias("rank"))
    )
    choices = wishes.withColumn("choice", explode(sequence(lit(1), "wanted")))
    favourites = materialize_lookup(popular.where(col("rank") <= (most["wanted"] or 0)))
    offers = [
        null_safe_merge_join(
            choices, _rank_candidates(known, wishes, popular), [*_CONTEXT_KEY, "choice"]
        ),
        null_safe_join(
            choices.hint("merge"),
            favourites.withColumn("choice", col("rank")),
            ["choice"],
        ),
        tested.withColumn("is_taken", lit(True)),
    ]
    candidates = materialize(
        union_by_name(offers)
        .groupBy(*student, "activity_id")
        .agg(
            F.max("score").alias("score"),
            F.min("rank").alias("rank"),
            count("is_taken").alias("taken"),
        )
        .where("taken = 0")
    )

    def best(*order: Column) -> DataFrame:
        place = row_number().over(
            Window.partitionBy("student_id").orderBy(*order, "activity_id")
        )
        ranked = candidates.withColumn("place", place).where(col("place") <= places)
        return ranked.select(
            "student_id", "place", "activity_id", "held_out_activity_id"
        )

    hits = count_if(col("activity_id") == col("held_out_activity_id"))
    hit_rate = try_divide(hits, lit(size["students"]))
    by_rank = asc_nulls_last("rank")
    rows, own = materialize_and_measure(best(desc("score"), by_rank), hit_rate=hit_rate)
    popular = best(by_rank).agg(hit_rate.alias("popularity_hit_rate")).first().asDict()
    return EvaluationResult(rows, size | own | popular)


def _score_transitions(known: DataFrame, popular: DataFrame) -> DataFrame:
    """Every ``offer`` that ever came one or two stops after an activity, scored and numbered.

    Its ``level`` is the least whole number n for which the score exceeds 2 to the power of -n.
    """
    moves = (
        known.select(
            "activity_id", "from_end", posexplode("ahead").alias("offset", "offer")
        )
        .withColumn("distance", col("offset") + 1)
        .where("distance < from_end")
        .groupBy(*_ORIGIN_KEY, "offer")
        .count()
    )
    totals = moves.groupBy(_ORIGIN_KEY).agg(F.sum("count").alias("total"))
    # A share from few paths, or from further back, is trusted less.
    score = expr("count / (total + 10) / distance").alias("score")
    level = expr("length(bin((total + 10) * distance div count))").alias("level")
    scored = null_safe_merge_join(moves, totals, _ORIGIN_KEY).select(
        *_ORIGIN_KEY, "offer", score, level
    )
    ranked = null_safe_merge_join(scored, popular.toDF("offer", "rank"), ["offer"])
    return materialize(with_running_total(ranked, _ORIGIN_KEY, [desc("score"), "rank"]))


def _rank_candidates(
    known: DataFrame, wishes: DataFrame, popular: DataFrame
) -> DataFrame:
    """The best offers after each different pair of last stops, numbered as ``choice``.

    An offer's score is the sum of its scores after the two stops.
    """
    habits = _score_transitions(known, popular)
    place = explode(sequence(lit(1), "depth")).alias("running_total")
    looked_at = _depths(wishes, habits).select(
        *_CONTEXT_KEY, *_ORIGIN_KEY, "wanted", place
    )
    found = null_safe_merge_join(
        looked_at, habits, [*_ORIGIN_KEY, "running_total"]
    ).withColumns(
        {
            "activity_id": expr("if(distance = 1, previous_id, last_id)"),
            "distance": 3 - col("distance"),
        }
    )
    after_other = habits.select(
        *_ORIGIN_KEY, "offer", col("score").alias("other_score")
    )
    scored = null_safe_merge_join(
        found, after_other, [*_ORIGIN_KEY, "offer"], "left"
    ).selectExpr(
        *_CONTEXT_KEY,
        "wanted",
        "offer",
        "rank",
        "score + ifnull(other_score, 0) AS score",
    )
    best_first = Window.partitionBy(_CONTEXT_KEY).orderBy(desc("score"), "rank")
    return (
        scored.withColumn("choice", dense_rank().over(best_first).cast("bigint"))
        .where("choice <= wanted")
        .select(
            *_CONTEXT_KEY, "choice", col("offer").alias("activity_id"), "rank", "score"
        )
        .distinct()
    )


def _depths(wishes: DataFrame, habits: DataFrame) -> DataFrame:
    """How far down the successors of each of its stops a context must look to find its best offers.

    Two bounds hold, and the tighter one is used. One of the best is either among the best after
    the stop with more successors, or it follows the other stop too. And if one stop has enough
    offers down to some level, an offer two levels lower after both stops can't add up to any of
    them. No long list of successors need therefore be copied to every context.
    """
    contexts = wishes.groupBy(_CONTEXT_KEY).agg(F.max("wanted").alias("wanted"))
    starts = contexts.selectExpr(
        "*", "stack(2, last_id, 1, previous_id, 2) AS (activity_id, distance)"
    )
    lists = (
        habits.groupBy(*_ORIGIN_KEY, "level")
        .agg(F.max("running_total").alias("reach"))
        .groupBy(_ORIGIN_KEY)
        .agg(
            F.max("reach").alias("length"),
            expr("collect_list(struct(level, reach)) AS levels"),
        )
    )
    context = Window.partitionBy(_CONTEXT_KEY)
    is_shorter = row_number().over(context.orderBy(desc("length"), "distance")) == 2
    by_length = when(is_shorter, col("length")).otherwise(least("length", "wanted"))
    enough = expr("array_min(filter(levels, step -> step.reach >= wanted)).level")
    near = "filter(levels, step -> enough IS NULL OR step.level <= enough + 1)"
    by_level = expr(f"ifnull(array_max({near}).reach, 0)")
    is_tighter = F.sum("by_level").over(context) < F.sum("by_length").over(context)
    return (
        null_safe_merge_join(starts, lists, _ORIGIN_KEY)
        .withColumns({"by_length": by_length, "enough": F.min(enough).over(context)})
        .withColumn("by_level", by_level)
        .withColumn(
            "depth", when(is_tighter, col("by_level")).otherwise(col("by_length"))
        )
        .where("depth > 0")
    )
