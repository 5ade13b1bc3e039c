"""Tests for holdout predictions, segmentation and anomaly scoring."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import tables
from tests.comparison import rows_by_key, sorted_rows, run_sql, sql_records
from tests.odd_tables import generate_edge_case_tables
from vouchlens.operators.classifier import Classifier
from vouchlens.operators.clustering import assign_clusters
from vouchlens.operators.frames import literal_rows
from vouchlens.plans import fraud, models
from vouchlens.plans.models.predictions import DEFAULT_CUTOFF
from vouchlens.sources.schema import MEMBER_LOGS, PAYMENTS, REFERRALS, REWARD_LOGS
from vouchlens.sql import MACROS


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    ranks = scores[labels.index].rank()
    return (ranks[labels].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * (~labels).sum()
    )


def referral_ground_truth(data_dir: str) -> pd.DataFrame:
    referrals = pd.DataFrame(sql_records("typed_referrals", data_dir)).set_index(
        "referral_id"
    )
    return referrals.rename(columns={"referral_at": "time", "referral_source": "kind"})


def invalid_truth(data_dir: str) -> pd.DataFrame:
    report = pd.DataFrame(sql_records("referral_report_corrected", data_dir))
    return referral_ground_truth(data_dir).assign(
        label=~report.groupby("referral_id").is_business_logic_valid.all()
    )


def success_truth(data_dir: str) -> pd.DataFrame:
    statuses = (
        pd.DataFrame(sql_records("join_status", data_dir))
        .set_index("referral_id")
        .referral_status
    )
    return referral_ground_truth(data_dir).assign(
        label=statuses.map({"Berhasil": True, "Tidak Berhasil": False})
    )


def lead_truth(data_dir: str) -> pd.DataFrame:
    query = f"""
        SELECT lead_id, {MACROS["time"].format("created_at")} AS time, source_category AS kind,
               bool_or(lower(current_status) = 'won') OVER (PARTITION BY lead_id) IS TRUE AS label
        FROM lead_logs WHERE lead_id NOT IN ('', 'null') AND time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY time, id) = 1
    """
    return run_sql(query, data_dir).to_pandas().set_index("lead_id")


GROUND_TRUTHS = {
    models.invalid_referral_model: invalid_truth,
    models.referral_success_model: success_truth,
    models.lead_conversion_model: lead_truth,
}


@pytest.mark.parametrize("model", GROUND_TRUTHS)
def test_model_outperforms_per_source_baseline_on_holdout(spark, large_dir, model):
    ground_truth = GROUND_TRUTHS[model](large_dir)
    training = ground_truth[ground_truth.time < DEFAULT_CUTOFF]
    holdout = ground_truth[ground_truth.time >= DEFAULT_CUTOFF]
    predictions = model(spark, large_dir).toPandas().set_index(ground_truth.index.name)
    assert sorted(predictions.index) == sorted(holdout.index)
    assert predictions.label.dropna().to_dict() == holdout.label.dropna().to_dict()
    assert predictions.score.between(0, 1).all()

    training_labels = training.label.dropna().astype(float)
    holdout_labels = holdout.label.dropna().astype(bool)
    baseline = holdout.kind.map(training_labels.groupby(training.kind).mean()).fillna(
        training_labels.mean()
    )
    assert (
        area_under_curve(holdout_labels, predictions.score)
        > area_under_curve(holdout_labels, baseline) + 0.02
    )


@pytest.mark.parametrize(
    "model", [models.invalid_referral_model, models.referral_success_model]
)
def test_scores_are_deterministic_and_have_no_target_leakage(
    spark, odd_dir, tmp_path, model
):
    scores = dict(sorted_rows(model(spark, odd_dir).select("referral_id", "score")))
    rows = generate_edge_case_tables(seed=1)
    null_outcomes = dict.fromkeys(
        [
            "user_referral_status_id",
            "referral_reward_id",
            "transaction_id",
            "updated_at",
        ]
    )
    rows[REFERRALS] = [
        {**row, **null_outcomes} if row["referral_id"] in scores else row
        for row in reversed(rows[REFERRALS])
    ]
    rows[REWARD_LOGS] = [
        row for row in rows[REWARD_LOGS] if row["user_referral_id"] not in scores
    ]
    assert (
        dict(
            sorted_rows(
                model(spark, tables.write_tables(tmp_path, rows)).select(
                    "referral_id", "score"
                )
            )
        )
        == scores
    )


def test_saved_model_trained_on_single_class_scores_unseen_categories(spark, tmp_path):
    schema = "colour string, owner string, label boolean"
    Classifier(["colour"], "owner").train(
        literal_rows(spark, [("red", "a", True)] * 8, schema), str(tmp_path)
    )
    unlabeled_df = literal_rows(
        spark, [("red", "a", None), ("blue", None, None)], schema
    )
    scores = rows_by_key(
        Classifier(["colour"], "owner").load(str(tmp_path)).score(unlabeled_df),
        "colour",
    )
    assert 0.5 < scores["blue"]["score"] < scores["red"]["score"] < 1


def test_segmentation_converges_and_is_deterministic(spark, session_with, medium_dir):
    result_df = models.referrer_segments(spark, medium_dir)
    features = result_df.toPandas().set_index("referrer_id").sort_index()
    segments = features.pop("segment")
    referrals = referral_ground_truth(medium_dir)
    flags = [
        referrals.is_rewarded,
        referrals.transaction_id.notna(),
        referrals.kind == "Lead",
    ]
    rates = [flag.groupby(referrals.referrer_id).mean() for flag in flags]
    np.testing.assert_allclose(
        features,
        np.column_stack([np.log1p(referrals.groupby("referrer_id").size()), *rates]),
    )

    scaled_features = features / features.std()
    centroids = scaled_features.groupby(segments).mean()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.log_volume.is_monotonic_increasing
    )
    assert (nearest_centroid == segments).mean() > 0.99
    rerun_df = models.referrer_segments(
        session_with({"spark.sql.shuffle.partitions": 3}), medium_dir
    )
    assert sorted_rows(rerun_df) == sorted_rows(result_df)


@pytest.mark.parametrize(
    ("values", "expected"), [([2, 2], [0, 0]), ([1, 1, 9], [0, 0, 1])]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, values, expected
):
    df = literal_rows(
        spark, [(value, 0.5) for value in values], "x double, constant double"
    )
    assert [
        row[2]
        for row in sorted_rows(assign_clusters(df, ["x", "constant"], 5, "segment"))
    ] == expected


def test_anomaly_scores_rank_abusers_highest_and_ignore_high_volume_alone(
    spark, tmp_path
):
    rows = {REFERRALS: [], PAYMENTS: [], REWARD_LOGS: [], MEMBER_LOGS: []}

    def add_referrer(
        referrer_id,
        count=8,
        step=timedelta(days=2),
        hour=3,
        delay=1,
        grants=1,
        status="PAID",
        **overrides,
    ):
        rows[MEMBER_LOGS].append(
            tables.member(len(rows[MEMBER_LOGS]), referrer_id, user_id=referrer_id)
        )
        for index in range(count):
            referral_id = f"{referrer_id}-{index}"
            referral_at = datetime(2023, 1, 1, hour) + index * step
            referral = tables.referral(
                referral_id,
                referrer_id=referrer_id,
                referral_at=str(referral_at),
                **overrides,
            )
            payment_fields = {
                "transaction_at": str(referral_at + timedelta(hours=delay)),
                "transaction_status": status,
            }
            rows[REFERRALS].append(referral)
            rows[PAYMENTS].append(tables.payment(referral_id, **payment_fields))
            for _ in range(grants):
                rows[REWARD_LOGS].append(
                    tables.reward_log(len(rows[REWARD_LOGS]), referral_id)
                )

    for index in range(40):
        add_referrer(f"honest{index}", count=1 + index % 6)
    add_referrer("busy", count=200)
    add_referrer("company", count=1500, step=timedelta(days=1) / 50)
    rows[MEMBER_LOGS][-1]["timezone_homeclub"] = None
    add_referrer("one_late_night", count=1, hour=19)
    abuse_patterns = {
        "burst": {"count": 14, "step": timedelta(minutes=1)},
        "night": {"hour": 19},
        "backdated_payment": {"delay": -1},
        "shared_phone": {"referee_phone": "one-phone"},
        "shared_payment": {"transaction_id": "one-payment", "grants": 0},
        "self_referral": {"referee_name": "MEMBER  self_referral"},
        "repeated_grant": {"grants": 2},
        "unbacked_grant": {"status": "DECLINED"},
    }
    for name, pattern in abuse_patterns.items():
        add_referrer(name, **pattern)

    scores = rows_by_key(
        fraud.referrer_anomaly_scores(spark, tables.write_tables(tmp_path, rows)),
        "referrer_id",
    )
    top_anomalies = sorted(scores.values(), key=lambda row: -row["anomaly_score"])[
        : len(abuse_patterns)
    ]
    assert {row["referrer_id"]: row["main_sign"] for row in top_anomalies} == {
        name: name for name in abuse_patterns
    }
    assert (scores["busy"]["anomaly_score"], scores["busy"]["main_sign"]) == (0, None)
    assert (scores["company"]["anomaly_score"], scores["company"]["burst_count"]) == (
        0,
        0,
    )


def test_clustering_raises_when_no_attempt_converges(spark, monkeypatch):
    monkeypatch.setattr("vouchlens.operators.clustering.MAX_ITERATIONS", 1)
    monkeypatch.setattr("vouchlens.operators.clustering.ATTEMPTS", 2)
    with pytest.raises(RuntimeError, match="None of 2 starts"):
        assign_clusters(
            spark.range(100).selectExpr("double(id) AS x"), ["x"], 3, "segment"
        )
