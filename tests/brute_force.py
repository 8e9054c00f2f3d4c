"""Naive in-memory reference implementations of algorithms that cannot be expressed in SQL."""

import math
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def add_intercept_column(features):
    return np.column_stack([features, np.ones(len(features))])


def descend(gradient, weights, step_size, reg_param, max_iter):
    for iteration in range(1, max_iter + 1):
        update = (
            step_size / math.sqrt(iteration) * (gradient(weights) + reg_param * weights)
        )
        weights = weights - update
        if iteration > 1 and np.linalg.norm(update) < 1e-3 * max(
            1, np.linalg.norm(weights)
        ):
            break
    return weights, iteration


def fit_logistic_gd(features, labels, step_size, reg_param):
    design = add_intercept_column(features)

    def gradient(weights):
        return ((sigmoid(design @ weights) - labels)[:, None] * design).mean(axis=0)

    return descend(gradient, np.eye(design.shape[1])[-1], step_size, reg_param, 50)


def fit_svm_gd(features, labels):
    signed_features = (2 * labels - 1)[:, None] * features

    def gradient(weights):
        return -signed_features[signed_features @ weights < 1].sum(axis=0) / len(labels)

    return descend(gradient, np.zeros(features.shape[1]), 1.0, 0.01, 100)


def log_loss(probabilities, labels):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def elastic_net_objective(
    features, labels, weights, intercept, logistic, l1=0.24, l2=0.06
):
    scaled_weights = weights * features.std(axis=0, ddof=1)
    margins = features @ weights + intercept
    lasso = l1 * np.abs(scaled_weights).sum()
    ridge = l2 / 2 * scaled_weights @ scaled_weights
    if logistic:
        return log_loss(sigmoid(margins), labels) + lasso + ridge
    label_std = labels.std(ddof=1)
    return (
        np.mean((labels - margins) ** 2) / 2 + lasso + ridge / label_std
    ) / label_std**2


def fit_elastic_net(features, labels, logistic, l1=0.24, l2=0.06):
    """Fit an elastic net by proximal gradient descent and return its weights and intercept."""
    feature_std = np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0, ddof=1), np.inf
    )
    design = add_intercept_column((features - features.mean(axis=0)) / feature_std)
    l2 = l2 if logistic else l2 / labels.std(ddof=1)
    step_size = len(labels) / np.linalg.norm(design, 2) ** 2
    coef = np.zeros(design.shape[1])
    for _ in range(5000):
        margins = design @ coef
        coef -= (
            step_size
            * ((sigmoid(margins) if logistic else margins) - labels)
            @ design
            / len(labels)
        )
        coef[:-1] = (
            np.sign(coef[:-1])
            * np.maximum(np.abs(coef[:-1]) - step_size * l1, 0)
            / (1 + step_size * l2)
        )
    weights = coef[:-1] / feature_std
    return weights, coef[-1] - weights @ features.mean(axis=0)


def relative_objective_improvement(features, labels, weights, intercept, logistic):
    """Return the fraction of the objective gap closed between intercept-only and optimal fits."""
    mean = labels.mean()
    models = [
        (
            np.zeros(features.shape[1]),
            math.log(mean / (1 - mean)) if logistic else mean,
        ),
        (np.array(weights), intercept),
        fit_elastic_net(features, labels, logistic),
    ]
    baseline, actual, optimum = (
        elastic_net_objective(features, labels, *m, logistic) for m in models
    )
    return (baseline - actual) / (baseline - optimum)


def roc_area(scores, labels):
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def principal_components(vectors, num_components):
    variances, eigenvectors = np.linalg.eigh(np.cov(vectors.T))
    loadings = [
        v * np.sign(v[np.abs(v).argmax()])
        for v in eigenvectors.T[::-1][:num_components]
    ]
    return variances[::-1][:num_components], np.array(loadings)


def read_graphml(text):
    """Parse GraphML into properties by node ID and ``(id, source, target, properties)`` edges.

    Return ``None`` if the document is malformed, has a DOCTYPE or is not GraphML.
    """
    try:
        document = minidom.parseString(text)
    except ExpatError:
        return None
    if document.doctype or document.documentElement.localName != "graphml":
        return None

    def find_elements(name):
        return document.getElementsByTagNameNS("*", name)

    def get_attribute(element, name):
        return element.getAttribute(name) if element.hasAttribute(name) else None

    def parse_properties(element):
        properties = {}
        for child in element.childNodes:
            if child.localName == "data" and child.hasAttribute("key"):
                keys = [
                    k
                    for k in declared_keys
                    if get_attribute(k, "id") == get_attribute(child, "key")
                ]
                if keys and keys[-1].hasAttribute("attr.name"):
                    value = "".join(
                        t.data for t in child.childNodes if isinstance(t, minidom.Text)
                    )
                    properties[get_attribute(keys[-1], "attr.name")] = value.strip(
                        " \t\r\n"
                    )
        return properties

    declared_keys, nodes = find_elements("key"), {}
    for node in find_elements("node"):
        if node.hasAttribute("id"):
            nodes.setdefault(get_attribute(node, "id"), {}).update(
                parse_properties(node)
            )
    edge_attrs = ("id", "source", "target")
    return nodes, [
        (*(get_attribute(edge, attr) for attr in edge_attrs), parse_properties(edge))
        for edge in find_elements("edge")
    ]
