"""Brute-force reference implementations for verifying the library's results on small inputs."""

from __future__ import annotations

import csv
import re
from decimal import Decimal

import numpy as np
import pandas as pd

from lateboard.catalog import load_equivalent_sql
from tests.comparison import run_sql


def run_reference_sql(job_name: str, data_dir: str) -> pd.DataFrame:
    """Run a job's equivalent SQL in DuckDB and return the result."""
    return run_sql(load_equivalent_sql()[job_name], data_dir).to_pandas()


def standardize(values) -> np.ndarray:
    values = np.asarray(values, float)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - point, axis=1) for point in left])


def silhouette_scores(points: np.ndarray, labels) -> np.ndarray:
    labels, scores = np.asarray(labels), []
    for point, label in zip(points, labels):
        distances, in_cluster = np.linalg.norm(points - point, axis=1), labels == label
        intra_dist = distances[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter_dist = min(
            distances[labels == other_label].mean()
            for other_label in np.unique(labels[~in_cluster])
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if in_cluster.sum() > 1 and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)


def dbscan(
    points: np.ndarray, radius: float = 1.5, min_points: int = 3
) -> tuple[list[int], list[int]]:
    """Return each point's neighbour count and cluster label (-1 for noise)."""
    adjacency = pairwise_distances(points, points) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            frontier = np.array([start])
            label = labels.max() + 1
            while len(frontier):
                labels[frontier] = label
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & is_core & (labels < 0)
                )
    return adjacency.sum(axis=1).tolist(), [
        int(min(labels[row & is_core], default=-1)) for row in adjacency
    ]


def principal_components(values) -> tuple[np.ndarray, np.ndarray]:
    """Compute explained variance ratios and unit-length components using singular value decomposition."""
    _, singular_values, components = np.linalg.svd(
        standardize(values), full_matrices=False
    )
    signs = [np.sign(component[np.abs(component).argmax()]) for component in components]
    return singular_values**2 / (singular_values**2).sum(), components * np.c_[signs]


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = labels.sum()
    return (ranks[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def logistic_probabilities(features, labels) -> np.ndarray:
    """Return probabilities from a class-balanced, L2-regularized logistic regression fitted by Newton's method."""
    design = np.c_[standardize(features), np.ones(len(labels))]
    labels = np.asarray(labels)
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (probs - labels)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            design.T * (weights * probs * (1 - probs)) @ design + penalty, gradient
        )
    return probs


def ks_statistic(sample, population) -> float:
    thresholds = np.unique(population)
    ecdfs = [
        np.searchsorted(np.sort(values), thresholds, side="right") / len(values)
        for values in (sample, population)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def parse_csv(body: str, schema) -> list[tuple[str, str | None, tuple | None]]:
    """Return each non-empty line after the header with either its rejection reason or its parsed fields."""

    def cast_field(text: str | None, data_type: str):
        if text in (None, "", "NA", "NaN", "NULL"):
            return None
        if data_type == "string":
            return text
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
            raise ValueError(text)
        number = Decimal(text)
        if data_type == "int" and (
            number != int(number) or not -(2**31) <= number < 2**31
        ):
            raise ValueError(text)
        return int(number) if data_type == "int" else float(number)

    def parse_line(line: str) -> tuple:
        header = next(csv.reader([lines[0].lower()]))
        fields = next(csv.reader([line]))
        if len(fields) != len(header):
            return line, "field_count", None
        record = dict(zip(header, fields))
        try:
            return (
                line,
                None,
                tuple(
                    cast_field(record.get(field.name), field.dataType.simpleString())
                    for field in schema
                ),
            )
        except ValueError:
            return line, "bad_number", None

    lines = [line for line in re.split(r"\r?\n", body) if line]
    return [parse_line(line) for line in lines[1:]]
