"""Save and load models, and export linear classifiers as PMML."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from xml.etree import ElementTree

from pyspark.sql import SparkSession

from tablelearn.learning.linear import LinearModel
from tablelearn.learning.scorer import Scorer
from tablelearn.learning.trees import ALGORITHMS, TreeModel
from tablelearn.storage.files import read_text, write_text
from tablelearn.storage.versions import VersionedFolder

Model = LinearModel | TreeModel | Scorer


def save_model(spark: SparkSession, folder: str, model: Model) -> None:
    """Save ``model`` as a new version in ``folder``, superseding any earlier or incomplete save.

    The previous model stays loadable until the new one is published.
    """
    with VersionedFolder(spark, folder).publish() as path:
        if isinstance(model, TreeModel):
            model.fitted.write().save(f"{path}/trees")
            metadata = {"algorithm": model.algorithm}
        else:
            algorithm = "scorer" if isinstance(model, Scorer) else "linear"
            metadata = {"algorithm": algorithm, **asdict(model)}
        write_text(spark, f"{path}/model.json", json.dumps(metadata))


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a published model."""
    return bool(VersionedFolder(spark, folder).versions())


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest model saved in ``folder``, regardless of its type."""
    path = VersionedFolder(spark, folder).latest()
    metadata = json.loads(read_text(spark, f"{path}/model.json"))
    algorithm = metadata.pop("algorithm")
    if algorithm == "linear":
        return LinearModel.of(**metadata)
    if algorithm == "scorer":
        return Scorer(**metadata | {"model": LinearModel.of(**metadata["model"])})
    return TreeModel(algorithm, ALGORITHMS[algorithm].model.load(f"{path}/trees"))


def to_pmml(model: LinearModel, name: str, fields: Sequence[str]) -> str:
    """Return a PMML 4.2 document that predicts class 1 if the margin on ``fields`` is positive."""
    add_element = ElementTree.SubElement
    document = ElementTree.Element(
        "PMML", xmlns="http://www.dmg.org/PMML-4_2", version="4.2"
    )
    add_element(
        add_element(document, "Header", description=name),
        "Application",
        name="tablelearn",
    )

    data_dictionary = add_element(
        document, "DataDictionary", numberOfFields=str(len(fields) + 1)
    )
    model_element = add_element(
        document,
        "RegressionModel",
        modelName=name,
        functionName="classification",
        normalizationMethod="none",
    )
    schema = add_element(model_element, "MiningSchema")
    for field in fields:
        add_element(
            data_dictionary,
            "DataField",
            name=field,
            optype="continuous",
            dataType="double",
        )
        add_element(schema, "MiningField", name=field, usageType="active")
    add_element(
        data_dictionary,
        "DataField",
        name="target",
        optype="categorical",
        dataType="string",
    )
    add_element(schema, "MiningField", name="target", usageType="target")

    positive_table = add_element(
        model_element,
        "RegressionTable",
        intercept=repr(model.intercept),
        targetCategory="1",
    )
    for field, weight in zip(fields, model.weights, strict=True):
        add_element(
            positive_table, "NumericPredictor", name=field, coefficient=repr(weight)
        )
    add_element(model_element, "RegressionTable", intercept="0.0", targetCategory="0")
    ElementTree.indent(document)
    return (
        ElementTree.tostring(document, encoding="utf-8", xml_declaration=True).decode()
        + "\n"
    )
