"""Test that saved models reproduce training job scores on raw lines and score unlabelled lines."""

from dataclasses import replace

import pytest

from tablelearn import cli
from tablelearn.learning.linear import LinearModel
from tablelearn.learning.scorer import LayoutError, Scorer
from tablelearn.plans import credit, deployment, deposit_models, fuel, housing, market
from tablelearn.plans.datasets import AUTO, CREDIT
from tablelearn.storage.models import save_model
from tests.support import JobOutput, assert_same_rows, make_lines_df

JOBS = {
    "credit": credit.credit_approval_job,
    "deposit": deposit_models.deposit_logistic_job,
    "market": market.market_direction_job,
    "housing": housing.housing_value_job,
    "auto": fuel.fuel_economy_job,
}
# Predicts 1 + cylinders + 10 * cylinders ** 2.
QUADRATIC_MODEL = LinearModel.of([1, 10] + [0] * 33, 1)
CAR_MODEL = Scorer(
    "auto", AUTO.layout.names(), QUADRATIC_MODEL, "identity", 2, {"train": 1}, 0
)


@pytest.fixture(scope="module")
def deployed(spark, tiny_tables):
    return deployment.model_deployment_job(spark, tiny_tables).collect()


@pytest.mark.parametrize("feed", JOBS)
def test_loaded_models_match_training_job_scores(spark, tiny_tables, deployed, feed):
    scores = {row.line_id: row for row in deployed if row.feed == feed}
    job_df = JOBS[feed](spark, tiny_tables)
    columns = [name for name in job_df.columns if name in deployed[0]]
    expected = job_df.select(*columns).collect()
    actual = [[scores[row.line_id][name] for name in columns] for row in expected]
    assert_same_rows(actual, expected)

    dataset = deployment.DATASETS[feed]
    scores_by_example = {}
    valid_rows = dataset.examples(dataset.lines(spark, tiny_tables)).collect()
    assert {row.line_id for row in valid_rows} == {
        key for key in scores if scores[key].split != "new"
    }
    if dataset.learn_from_distinct:
        for row in valid_rows:
            scores_by_example.setdefault((row.label, *row.features), set()).add(
                scores[row.line_id][2:]
            )
        assert set(map(len, scores_by_example.values())) == {1} and len(
            scores_by_example
        ) < len(valid_rows)


def test_cli_scores_new_lines_using_only_saved_model(spark, tmp_path):
    # All car records, including the malformed ones, are synthetic.
    other_fields = "1,1,1,1,1,1,car"
    lines = [
        "mpg,cylinders",
        f"20,2,{other_fields}",
        f"?,2,{other_fields}",
        f",3,{other_fields}",
        f"NaN,1,{other_fields}",
    ]
    (tmp_path / "cars.txt").write_text(
        "\n".join([*lines, f"?,?,{other_fields}", "20,2"])
    )
    save_model(spark, f"{tmp_path}/model", CAR_MODEL)
    cli.main(
        [
            "score",
            f"{tmp_path}/cars.txt",
            f"{tmp_path}/out",
            "--model",
            f"{tmp_path}/model",
        ]
    )
    output = JobOutput(spark, tmp_path / "out")
    assert sorted(output.table("scores").collect()) == [
        ("auto", 2, 20, None, None, 43),
        ("auto", 3, None, "new", None, 43),
        ("auto", 4, None, "new", None, 94),
        ("auto", 5, None, "new", None, 12),
    ]
    quarantine_df = output.table("quarantine").select("line_id", "reason")
    assert sorted(quarantine_df.collect()) == [(6, "number"), (7, "field_count")]


@pytest.mark.parametrize(
    ("model", "feed"),
    [
        (CAR_MODEL, "market"),
        (replace(CAR_MODEL, slots=CAR_MODEL.slots[::-1]), None),
        (LinearModel.of([0] * CREDIT.layout.width), "credit"),
    ],
)
def test_rejects_model_with_mismatched_feature_layout(spark, tmp_path, model, feed):
    save_model(spark, f"{tmp_path}/model", model)
    with pytest.raises(LayoutError):
        deployment.run_scoring(
            make_lines_df(spark, []), str(tmp_path), f"{tmp_path}/model", feed
        )
