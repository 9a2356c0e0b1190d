"""Test that models return all expected rows and beat simple baselines on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from larder.entities import ORDERS, PRODUCTS
from larder.models.departments import suggest_departments
from larder.models.order_gaps import predict_gaps
from larder.models.segments import reseed_empty_segments, segment_users
from larder.plans.history import build_cleaned_view
from larder.sources.dataset import Dataset
from tests.support import day, collect_sorted_rows

PURCHASES_SQL = """(
    SELECT * FROM $basket_items JOIN $current_orders USING (order_id) WHERE user_id IS NOT NULL
)"""
HISTORY_SQL = f"(SELECT DISTINCT user_id, product_id FROM {PURCHASES_SQL} WHERE eval_set = 'prior')"
GAPS_SQL = """(
    SELECT *, if(days_since_prior_order BETWEEN 0 AND 365, days_since_prior_order, NULL) AS gap
    FROM $current_orders WHERE user_id IS NOT NULL
)"""
COMPLEMENTS_SQL = """(
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM $basket_items)
    SELECT a.product_id, b.product_id AS substitute_id
    FROM items AS a JOIN items AS b USING (order_id)
    GROUP BY ALL HAVING 20 * count(*) >= least(max(a.n), max(b.n))
)"""


def parametrize_query(query, folders=("medium", "awkward", "empty")):
    return pytest.mark.parametrize(
        ("query", "folder"), [(query, folder) for folder in folders]
    )


def area_under_roc(scores, labels):
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    rank_sums = sum(
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negatives)


@parametrize_query("reorder_prediction")
def test_scores_all_prior_products_for_users_with_target_order(outcome):
    outcome.only("user_id", "product_id", "label").assert_equals(f"""
        SELECT user_id, product_id,
               CASE WHEN kind = 'train' THEN (held.order_id IS NOT NULL)::INT END AS label
        FROM {HISTORY_SQL}
        JOIN (
            SELECT user_id, max(order_id) AS order_id, arg_max(eval_set, order_id) AS kind
            FROM $current_orders WHERE eval_set IN ('train', 'test') GROUP BY user_id
        ) USING (user_id)
        LEFT JOIN $basket_items AS held USING (order_id, product_id)
    """)
    assert (
        outcome.ask("FROM result WHERE (probability BETWEEN 0 AND 1) IS NOT TRUE") == []
    )


@parametrize_query("reorder_prediction", ["medium", "large"])
def test_reorder_probabilities_are_calibrated_and_match_baseline_auc(outcome):
    held_out = outcome.ask(f"""
        SELECT label, probability, count(*) / any_value(orders)
        FROM result JOIN {PURCHASES_SQL} USING (user_id, product_id)
        JOIN (
            SELECT user_id, count(*) AS orders
            FROM $current_orders WHERE eval_set = 'prior' GROUP BY user_id
        ) USING (user_id)
        WHERE eval_set = 'prior' AND label IS NOT NULL AND user_id % 5 = 0
        GROUP BY user_id, product_id, label, probability
    """)
    labels, probabilities, purchase_rates = np.array(held_out).T
    assert abs(probabilities.mean() - labels.mean()) < 0.03
    assert (
        area_under_roc(probabilities, labels)
        > area_under_roc(purchase_rates, labels) - 0.01
    )


@parametrize_query("next_order_gap_prediction")
def test_predicts_gap_for_every_train_and_test_order(outcome):
    outcome.only("order_id", "user_id", "eval_set", "actual_days").assert_equals(f"""
        SELECT order_id, user_id, eval_set, gap AS actual_days
        FROM {GAPS_SQL} WHERE eval_set IN ('train', 'test')
    """)
    assert (
        outcome.ask("FROM result WHERE (predicted_days BETWEEN 0 AND 365) IS NOT TRUE")
        == []
    )


@parametrize_query("next_order_gap_prediction", ["medium"])
def test_gap_predictions_beat_global_and_user_mean_baselines(outcome):
    [(model_mse, global_mean_mse, user_mean_mse)] = outcome.ask(f"""
        SELECT avg((actual_days - predicted_days) ** 2), avg((actual_days - typical) ** 2),
               avg((actual_days - coalesce(habit, typical)) ** 2)
        FROM (SELECT *, avg(actual_days) FILTER (eval_set = 'train') OVER () AS typical FROM result)
        LEFT JOIN (
            SELECT user_id, avg(gap) AS habit FROM {GAPS_SQL} WHERE eval_set = 'prior' GROUP BY user_id
        ) USING (user_id)
        WHERE eval_set = 'test'
    """)
    assert model_mse < min(global_mean_mse, user_mean_mse)


def test_held_out_gaps_do_not_leak_into_predictions(spark, folders):
    orders = build_cleaned_view(Dataset(spark, folders["medium"]), ORDERS)
    gap = F.when(F.col("eval_set") == "test", 300.0).otherwise(
        F.col("days_since_prior_order")
    )
    original, perturbed = (
        dict(predict_gaps(df).select("order_id", "predicted_days").collect())
        for df in (orders, orders.withColumn("days_since_prior_order", gap))
    )
    assert original == pytest.approx(perturbed)


@pytest.mark.parametrize("labels", [10, 10_000])
def test_gap_model_learns_offset_from_user_mean_at_any_training_size(spark, labels):
    orders = spark.range(4 * labels).selectExpr(
        "id AS order_id",
        "id DIV 4 AS user_id",
        "int(id % 4) AS order_number",
        "if(id % 4 = 3, 'train', 'prior') AS eval_set",
        "if(id % 4 = 3, 20D, 4D) AS days_since_prior_order",
        "0 AS is_first_order",
    )
    assert predict_gaps(orders).agg(F.avg("predicted_days")).first()[
        0
    ] == pytest.approx(20)


@parametrize_query("user_segments")
def test_users_are_assigned_to_nearest_centroid(outcome):
    outcome.only("user_id", "line_count").assert_equals(
        "SELECT user_id, line_count FROM $user_frequency"
    )
    shares = outcome.ask("""
        SELECT dense_rank() OVER (ORDER BY user_id) - 1,
               dense_rank() OVER (ORDER BY department) - 1, count(*) / line_count
        FROM result JOIN $gold_order_fact USING (user_id) GROUP BY user_id, department, line_count
    """)
    if not shares:
        return
    users, departments, values = zip(*shares)
    profiles = np.zeros((max(users) + 1, max(departments) + 1))
    profiles[users, departments] = values
    assignments = outcome.ask("SELECT segment, distance FROM result ORDER BY user_id")
    segments, reported_distances = np.array(assignments).T
    segment_ids, segment_idx = np.unique(segments, return_inverse=True)
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segment_ids]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert reported_distances == pytest.approx(
        distances[np.arange(len(segment_idx)), segment_idx]
    )
    assert np.mean(reported_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert len(profiles) < 100 or list(segment_ids) == list(range(8))


def test_all_segments_are_used_when_most_users_share_three_profiles(table):
    common = [(user, "abc"[user % 3]) for user in range(30_000)]
    varied = [(-n, name) for n in range(1, 101) for name in ["a"] * (100 + n) + [None]]
    segments = segment_users(
        table(common + varied, "user_id bigint, department string")
    ).collect()
    assert {row.segment for row in segments} == set(range(8))
    assert len({row.segment for row in segments if row.user_id >= 0}) == 3


def test_all_segments_are_used_with_thousands_of_departments(spark):
    fact = spark.range(15_000).selectExpr(
        "id % 1000 AS user_id", "string(id % 5001) AS department"
    )
    assert {row.segment for row in segment_users(fact).collect()} == set(range(8))


def test_empty_segment_is_reseeded_at_farthest_profile(spark):
    profiles = spark.createDataFrame(
        [([(0, 1.0)], 5), ([(0, 0.9), (1, 0.1)], 5), ([(2, 1.0)], 1)],
        "shares array<struct<slot: int, share: double>>, copies bigint",
    )
    _, centroids = reseed_empty_segments(
        profiles, np.array([[1.0, 0, 0], [9, 9, 9]]), segments=2
    )
    assert centroids == pytest.approx(np.array([[0.95, 0.05, 0], [0, 0, 1]]))


@parametrize_query("product_recommendations")
def test_recommendations_match_brute_force_top_n(outcome):
    outcome.assert_equals(f"""
        WITH prior AS (
            SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
                   count(DISTINCT order_id) OVER () AS all_baskets
            FROM {PURCHASES_SQL} WHERE eval_set = 'prior'
        ),
        draws AS (
            SELECT a.product_id, b.product_id AS drawn,
                   count(*) / (a.baskets + 20) - b.baskets / b.all_baskets AS gain
            FROM prior AS a JOIN prior AS b USING (order_id)
            GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, b.all_baskets
            HAVING count(*) >= 5 AND gain >= 0.1
        ),
        scores AS (
            SELECT user_id, product_id, buyers * (1 + 8 * coalesce(pull, 0) / 10000) AS score
            FROM (SELECT DISTINCT user_id FROM prior)
            CROSS JOIN (SELECT product_id, count(*) AS buyers FROM {HISTORY_SQL} GROUP BY product_id)
            LEFT JOIN (
                SELECT user_id, drawn AS product_id, sum(floor(gain * 10000)) AS pull
                FROM {HISTORY_SQL} JOIN draws USING (product_id) GROUP BY user_id, drawn
            ) USING (user_id, product_id)
            ANTI JOIN {HISTORY_SQL} USING (user_id, product_id)
        )
        SELECT user_id,
               (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id))::INT
                   AS pick_rank,
               product_id, score
        FROM scores QUALIFY pick_rank <= 10
    """)


@parametrize_query("product_recommendations", ["medium"])
def test_recommendation_hit_rate_beats_popularity_baseline(outcome):
    popular_sql = f"""(
        FROM (SELECT DISTINCT user_id FROM result)
        CROSS JOIN (SELECT product_id, count(*) AS buyers FROM {HISTORY_SQL} GROUP BY product_id)
        ANTI JOIN {HISTORY_SQL} USING (user_id, product_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY buyers DESC, product_id) <= 10
    )"""
    model_hits, baseline_hits = (outcome.ask(f"""
            SELECT count(DISTINCT user_id)
            FROM {source} JOIN {PURCHASES_SQL} USING (user_id, product_id) WHERE eval_set = 'train'
        """) for source in ("result", popular_sql))
    assert model_hits > baseline_hits > [(50,)]


@parametrize_query("department_suggestion")
def test_suggests_department_for_every_product_from_name_only(outcome):
    outcome.only("product_id", "product_name", "department_id").assert_equals("""
        SELECT product_id, product_name, department_id FROM $silver_products
        UNION ALL (
            SELECT DISTINCT ON (product_id) product_id, product_name, NULL
            FROM bronze_products ANTI JOIN $silver_products USING (product_id)
            WHERE product_id IS NOT NULL ORDER BY product_id, batch_id DESC, product_name
        )
    """)
    train_labels = outcome.ask(
        "SELECT department_id FROM $silver_products WHERE product_id % 5 <> 0"
    )
    assert set(outcome.ask("SELECT suggested_department_id FROM result")) <= set(
        train_labels
    )
    assert not outcome.ask("""
        SELECT 1 FROM result GROUP BY lower(coalesce(product_name, ''))
        HAVING count(DISTINCT suggested_department_id) > 1
    """)


@parametrize_query("department_suggestion", ["medium"])
def test_department_accuracy_is_comparable_to_best_single_word_baseline(outcome):
    [(model_correct, baseline_correct)] = outcome.ask("""
        WITH words AS (
            SELECT *, unnest(list_distinct(string_split(lower(product_name), ' '))) AS word
            FROM result WHERE department_id IS NOT NULL
        ),
        shares AS (
            SELECT word, department_id AS guess, sum(count(*)) OVER (PARTITION BY word) AS names,
                   count(*) / names AS share
            FROM words WHERE product_id % 5 <> 0 GROUP BY word, department_id
        ),
        guesses AS (
            SELECT DISTINCT ON (product_id) product_id, guess
            FROM words JOIN shares USING (word) WHERE names >= 3
            ORDER BY product_id, share DESC, guess
        )
        SELECT count(*) FILTER (suggested_department_id = department_id),
               count(*) FILTER (guess = department_id)
        FROM result LEFT JOIN guesses USING (product_id) WHERE product_id % 5 = 0
    """)
    assert model_correct >= 0.97 * baseline_correct > 100


def test_suggested_department_is_null_without_training_data(table):
    products = table([(5, "tea", "1", "1", day(1), 1)], PRODUCTS.bronze_columns)
    assert collect_sorted_rows(suggest_departments(products)) == [(5, "tea", 1, None)]
