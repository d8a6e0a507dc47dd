"""Test models on holdout data using independently computed metrics."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_equal_frames,
    create_dataframe,
    make_message,
    run_sql,
    make_sale,
    values,
)
from vendaval.models import (
    forecast,
    recommendations,
    returns,
    segments,
    validation_rules,
)
from vendaval.queries import learning
from vendaval.queries.definitions import load_sql_definition
from vendaval.queries.learning import CUTOFF
from vendaval.schema import WALK_IN_CUSTOMER


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module")
def fact(data_dir):
    return run_sql(load_sql_definition("build_sales_fact"), data_dir).to_pandas()


def test_return_probabilities_meet_auc_threshold_and_match_return_rate(
    spark, data_dir, fact
):
    result_df = learning.predict_order_returns(spark, data_dir)
    scored_pdf = result_df.toArrow().to_pandas().set_index("order_id")
    orders_pdf = fact.groupby("order_id").agg({"order_date": "min", "returned": "any"})
    assert (
        scored_pdf.had_return.to_dict()
        == orders_pdf.returned[orders_pdf.order_date >= CUTOFF].to_dict()
    )

    scores = scored_pdf.return_probability
    pairwise_diffs = np.subtract.outer(
        scores[scored_pdf.had_return].values, scores[~scored_pdf.had_return].values
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= 0.72 and scores.between(0, 1).all()
    assert scores.mean() == pytest.approx(scored_pdf.had_return.mean(), abs=0.04)
    assert returns.evaluate(result_df).first().area_under_roc == pytest.approx(
        auc, abs=1e-3
    )


def test_return_features_have_no_target_leakage(fact_of):
    not_returned_df, returned_df = (
        returns.build_order_features(fact_of(make_sale(returned=f)))
        for f in ("false", "true")
    )
    assert_equal_frames(not_returned_df, returned_df.drop("had_return"))


def test_forecast_outperforms_trailing_mean_baseline(spark, data_dir, fact):
    result_df = learning.forecast_category_revenue(spark, data_dir)
    daily_revenue = (
        fact.groupby(["product_category", "order_date"]).net_revenue.sum().to_dict()
    )
    rows, errors = values(result_df), np.zeros(2)
    assert len(rows) == 28 * fact.product_category[fact.order_date < CUTOFF].nunique()
    for category, day, actual, baseline, predicted in rows:
        trailing_total = sum(
            daily_revenue.get((category, CUTOFF - timedelta(n)), 0)
            for n in range(1, 57)
        )
        assert actual == daily_revenue.get((category, day), 0) and predicted >= 0
        assert baseline == pytest.approx(float(trailing_total) / 56)
        errors += abs(np.array([predicted, baseline]) - float(actual))
    assert errors[0] < errors[1]
    assert list(forecast.evaluate(result_df).first()) == pytest.approx(errors)


def test_forecast_captures_weekly_seasonality_without_lookahead(fact_of):
    days = [CUTOFF + timedelta(n) for n in range(-400, 7)]
    prices = [
        "999" if day >= CUTOFF else "30" if day.weekday() == 5 else "10" for day in days
    ]
    fact_df = fact_of(
        *(
            make_sale(order_date=str(d), unit_price=price)
            for d, price in zip(days, prices)
        )
    )
    predicted = values(
        forecast.forecast_revenue(fact_df, CUTOFF, 7), "forecast_date", "forecast"
    )
    assert [amount for _, amount in predicted] == pytest.approx(
        [10, 10, 10, 10, 30, 10, 10]
    )


def test_segments_are_compact_and_non_empty(spark, data_dir):
    customers_pdf = learning.segment_customers(spark, data_dir).toArrow().to_pandas()
    log_features = np.log1p(customers_pdf[list(segments.FEATURES)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and customers_pdf.recency_days.min() == 0
    )
    assert (distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert (
        distances[customers_pdf.index, customers_pdf.segment].sum()
        <= 0.35 * (scaled_features.values**2).sum()
    )


def test_saved_segment_model_assigns_new_customers(spark, warehouse):
    def make_customers(*revenues):
        rows = ", ".join(f"(3, 1, {revenue})" for revenue in revenues)
        return spark.sql(f"VALUES {rows}").toDF(*segments.FEATURES)

    model = warehouse.replace(
        "model", segments.fit(make_customers(10, 12, 9000, 9500), segments=2)
    )
    assert values(
        segments.assign(model, make_customers(1, 7000)), "net_revenue", "segment"
    ) == [
        (1, 0),
        (7000, 1),
    ]


def test_recommendations_exclude_purchases_and_outperform_popularity_baseline(
    spark, data_dir, fact, caplog
):
    with caplog.at_level("INFO", learning.logger.name):
        recommendations_pdf = (
            learning.recommend_products(spark, data_dir).toArrow().to_pandas()
        )
    sales_pdf = fact[fact.customer_id.notna() & (fact.customer_id != WALK_IN_CUSTOMER)]
    train_pdf = sales_pdf[sales_pdf.order_date < CUTOFF]
    holdout_pdf = sales_pdf[sales_pdf.order_date >= CUTOFF]
    train_purchases, holdout_purchases, recommended = (
        pdf.groupby("customer_id").product_name.agg(set).to_dict()
        for pdf in (train_pdf, holdout_pdf, recommendations_pdf)
    )
    buyer_counts = train_pdf.groupby("product_name").customer_id.nunique().to_dict()
    popular_products = sorted(
        buyer_counts, key=lambda name: (-buyer_counts[name], name)
    )

    hits = {"model_hits": 0, "baseline_hits": 0}
    assert recommendations_pdf.groupby("place").size().to_dict() == dict.fromkeys(
        range(1, 11), len(train_purchases)
    )
    for customer, purchased in train_purchases.items():
        assert (
            len(recommended[customer] - purchased) == 10
            and recommended[customer] <= buyer_counts.keys()
        )
        baseline = [
            name
            for name in popular_products[: 10 + len(purchased)]
            if name not in purchased
        ][:10]
        hits["model_hits"] += not holdout_purchases.get(customer, set()).isdisjoint(
            recommended[customer]
        )
        hits["baseline_hits"] += not holdout_purchases.get(customer, set()).isdisjoint(
            baseline
        )
    assert hits["model_hits"] > hits["baseline_hits"]
    assert str(hits).strip("{}") in caplog.text


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    fact_of, as_if_large
):
    history = {"all": "abc", "most": "ab", "one": "c"}
    sales = [
        make_sale(customer_id=customer, product_name=name, product_category=name)
        for customer, names in history.items()
        for name in names
    ]
    purchases_df = recommendations.get_distinct_purchases(fact_of(*sales))
    result_df = recommendations.recommend(
        purchases_df, recommendations.build_popularity_model(purchases_df)
    )
    assert values(result_df) == [("most", 1, "c"), ("one", 1, "a"), ("one", 2, "b")]


def test_category_inference_is_accurate_for_known_and_unseen_products(
    spark, data_dir, fact
):
    categories_by_product = (
        fact.groupby("product_name").product_category.agg(set).to_dict()
    )
    train_pdf = fact[fact.order_date < CUTOFF]
    known_names = set(train_pdf.product_name)
    known_categories = set(train_pdf.product_category)
    correct = {True: [], False: []}
    for name, is_new, _, category in values(
        learning.infer_product_category(spark, data_dir)
    ):
        assert is_new == (name not in known_names) and category in known_categories
        if name in categories_by_product:
            correct[is_new].append(category in categories_by_product.pop(name))
    assert (
        not categories_by_product
        and np.mean(correct[False]) >= 0.95
        and np.mean(correct[True]) >= 0.85
    )


def test_learned_rules_pass_normal_deliveries_and_detect_each_violation_type(
    spark, staged
):
    def make_sales(count, **overrides):
        return [
            make_sale(order_id=f"PED-{n}", quantity=str(n % 3 + 1)) | overrides
            for n in range(count)
        ]

    deliveries = {
        "2025-01-01": make_sales(99) + [make_sale(region="Sull")],
        "2025-01-02": make_sales(100, order_date="05/03/2024"),
        "2025-01-03": make_sales(100, channel="Drone"),
        "2025-01-04": make_sales(100, unit_price="10000.00"),
        "2025-01-05": make_sales(5),
    }
    events = [
        (day, record) for day, records in deliveries.items() for record in records
    ]
    feed = [
        make_message(message_id, day, **record)
        for message_id, (day, record) in enumerate(events)
    ]
    rules_df = validation_rules.learn_rules(staged(*make_sales(100)))
    checks_df = validation_rules.check_deliveries(
        rules_df, create_dataframe(spark, "sales_feed", feed)
    )
    failed_df = checks_df.where("NOT passed").select(
        F.day("delivery_date"), *validation_rules.RULE_KEY
    )
    assert values(failed_df) == [
        (2, "order_date", "format"),
        (2, "order_date", "required"),
        (3, "channel", "values"),
        (4, "unit_price", "range"),
        (5, "*", "daily_volume"),
        (5, "*", "sender_volume"),
    ]


def test_volume_checks_fail_for_empty_day_and_missing_source(spark, staged):
    rules_df = validation_rules.learn_rules(
        staged(*(make_sale(order_id=f"PED-{n}") for n in range(100)))
    )
    volumes = {1: (80, 20), 2: (80, 20), 4: (80, 0), 5: (80, 20)}
    events = [
        (day, source)
        for day, counts in volumes.items()
        for source, n in zip(("app", None), counts)
        for _ in range(n)
    ]
    feed = [
        make_message(n, f"2025-01-0{day}", source)
        for n, (day, source) in enumerate([*events, (1, "rare")])
    ]
    period = (date(2025, 1, 1), date(2025, 1, 6))
    checks_df = validation_rules.check_deliveries(
        rules_df, create_dataframe(spark, "sales_feed", feed), period
    )
    failures = values(
        checks_df.where("NOT passed").select(F.day("delivery_date"), "source_system")
    )
    assert failures == [
        (3, None),
        (3, "*"),
        (3, "app"),
        (4, None),
        (6, None),
        (6, "*"),
        (6, "app"),
    ]


def test_rule_violated_by_trusted_data_is_returned_but_not_suggested(staged):
    trusted_df = staged(*[make_sale()] * 9, make_sale(salesperson=None))
    not_suggested_df = validation_rules.learn_rules(trusted_df).where("NOT suggested")
    assert values(not_suggested_df, "column_name", "rule_type", "trusted_share") == [
        ("salesperson", "required", 0.1)
    ]
    lenient_rules_df = validation_rules.learn_rules(trusted_df, max_trusted_share=0.1)
    assert lenient_rules_df.where("NOT suggested").isEmpty()
