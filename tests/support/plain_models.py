"""Simple row-by-row reference implementations of feature extraction, scoring and model fitting."""

import math
import unicodedata
from collections import Counter
from itertools import chain, groupby, pairwise
from string import ascii_letters, ascii_uppercase

import numpy as np

from tests.support.tables import group, read_rows


def is_space(character):
    return character in "\t\n\v\f\r\x85" or unicodedata.category(character)[0] == "Z"


def strip(text):
    return text.strip("".join(filter(is_space, text)))


def extract_char_runs(text, predicate):
    return [
        "".join(run) for is_match, run in groupby(text or "", predicate) if is_match
    ]


def words(text):
    return extract_char_runs(text, lambda character: not is_space(character))


def tokens(text):
    candidates = extract_char_runs(
        (text or "").lower(),
        lambda character: character == "_"
        or unicodedata.category(character)[0] in "LN",
    )
    return [token for token in candidates if len(token) >= 2]


def terms(text, stop_words):
    unigrams = [token for token in tokens(text) if token not in stop_words]
    return unigrams + [" ".join(pair) for pair in pairwise(unigrams)]


def char_ngrams(text):
    padded = [f" {word} " for word in words((text or "").lower())]
    return [
        word[start : start + n]
        for word in padded
        for n in (2, 3, 4)
        for start in range(len(word) - n + 1)
    ]


def behaviors(review):
    def get_or_default(name, default):
        return default if review.get(name) is None else review[name]

    text = get_or_default("review_text", "")
    review_words = words(text)
    letters = [character for character in text if character in ascii_letters]
    return {
        "verified_purchase": get_or_default("verified_purchase", 0),
        "rating": get_or_default("rating", 5),
        "rating_extremity": abs(get_or_default("rating", 5) - 3),
        "review_length_chars": len(text),
        "review_length_words": len(review_words),
        "avg_word_length": sum(map(len, review_words)) / max(len(review_words), 1),
        "capital_ratio": sum(letter in ascii_uppercase for letter in letters)
        / max(len(letters), 1),
        "exclamation_count": text.count("!"),
        "question_count": text.count("?"),
        "reviewer_review_count": get_or_default("reviewer_review_count", 1),
    }


def round_half_up(value, digits):
    return math.floor(value * 10**digits + 0.5) / 10**digits


def auc(rows):
    """Compute the exact ROC AUC by comparing every positive-negative pair."""
    positives, negatives = (
        np.array([r["probability"] for r in rows if r["label"] == label])
        for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def fit_tfidf(train_rows, analyzer, vocab_size):
    """Fit TF-IDF on ``train_rows`` and return a function mapping a review to the weight of each vocabulary term."""
    doc_terms = [analyzer(review["review_text"]) for review in train_rows]
    term_freq = Counter(chain(*doc_terms))
    doc_freq = Counter(chain(*map(set, doc_terms)))
    candidates = [
        term for term in term_freq if 2 <= doc_freq[term] <= 0.95 * len(train_rows)
    ]
    vocabulary = sorted(candidates, key=lambda term: (-term_freq[term], term))[
        :vocab_size
    ]
    idf = {
        term: math.log((1 + len(train_rows)) / (1 + doc_freq[term])) + 1
        for term in vocabulary
    }

    def vectorize(review):
        counts = Counter(
            term for term in analyzer(review["review_text"]) if term in idf
        )
        raw_weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in counts.items()
        }
        l2_norm = math.hypot(*raw_weights.values()) or 1
        return {term: raw_weights.get(term, 0) / l2_norm for term in idf}

    return vectorize


class ReferenceLogisticRegression:
    """Class-balanced logistic regression, fitted to convergence with Newton's method on a dense design matrix."""

    def __init__(self, train_rows, blocks):
        self.blocks = blocks
        design = np.array([[*self.features(review), 1] for review in train_rows])
        labels = np.array([review["label"] for review in train_rows])
        sample_weights = len(labels) / (2 * np.bincount(labels))[labels]
        penalty = np.append(np.ones(design.shape[1] - 1), 0)
        params = np.zeros(design.shape[1])
        for _ in range(50):
            probs = 1 / (1 + np.exp(-design @ params))
            gradient = design.T @ (sample_weights * (probs - labels)) + penalty * params
            if np.abs(gradient).max() < 1e-9:
                self.coefficients = params[:-1]
                self.intercept = params[-1]
                return
            hessian = (
                design.T * sample_weights * probs * (1 - probs)
            ) @ design + np.diag(penalty)
            params -= np.linalg.solve(hessian, gradient)
        raise AssertionError("Newton's method did not converge")

    def features(self, review):
        return [value for block in self.blocks for value in block(review).values()]

    def score(self, reviews):
        margins = (
            np.dot(self.features(review), self.coefficients) + self.intercept
            for review in reviews
        )
        return [
            review | {"probability": 1 / (1 + math.exp(-margin))}
            for review, margin in zip(reviews, margins)
        ]


class ReferenceScorer:
    """Score individual reviews directly from the saved model tables."""

    def __init__(self, data_dir):
        self.stop_words = {row["word"] for row in read_rows(data_dir, "stop_words")}
        self.models = {
            row["dataset"]: row for row in read_rows(data_dir, "saved_models")
        }
        self.terms = {
            (row["dataset"], row["term"]): row
            for row in read_rows(data_dir, "saved_terms")
        }
        self.trees = group(read_rows(data_dir, "saved_trees"), "dataset")

    def has(self, settings):
        dataset = settings["dataset"]
        model_key = settings["model_key"]
        return dataset in self.models and (
            model_key == "logistic_regression"
            or model_key == "hybrid_rf"
            and dataset in self.trees
        )

    def weights(self, dataset, text):
        counts = Counter(
            term
            for term in terms(text, self.stop_words)
            if (dataset, term) in self.terms
        )
        raw_weights = {
            term: (1 + math.log(count)) * self.terms[dataset, term]["idf"]
            for term, count in counts.items()
        }
        l2_norm = math.hypot(*raw_weights.values())
        return {term: value / l2_norm for term, value in raw_weights.items()}

    def forest(self, dataset, term_weights, behavior_features):
        """Return the mean tree prediction. Any weight or feature may be an array, to score several variants at once."""
        model = self.models[dataset]
        scaler = zip(
            model["behavior_names"], model["behavior_means"], model["behavior_scales"]
        )
        features = {
            "term": term_weights,
            "behavior": {
                name: (behavior_features[name] - mean) / scale
                for name, mean, scale in scaler
            },
        }

        def predict_tree(nodes, node_index):
            node = nodes[node_index]
            if node["kind"] == "leaf":
                return node["deceptive_weight"] / (
                    node["genuine_weight"] + node["deceptive_weight"] or 1
                )
            goes_left = features[node["kind"]].get(node["feature"], 0) <= node["cut"]
            if isinstance(goes_left, np.ndarray):
                return np.where(
                    goes_left,
                    predict_tree(nodes, node["left_node"]),
                    predict_tree(nodes, node["right_node"]),
                )
            return predict_tree(nodes, node["left_node" if goes_left else "right_node"])

        return sum(
            predict_tree(tree["nodes"], 0) for tree in self.trees[dataset]
        ) / len(self.trees[dataset])

    def probability(self, settings, review):
        dataset = settings["dataset"]
        term_weights = self.weights(dataset, review["review_text"])
        if settings["model_key"] == "hybrid_rf":
            return self.forest(dataset, term_weights, behaviors(review))
        margin = sum(
            weight * self.terms[dataset, term]["coefficient"]
            for term, weight in term_weights.items()
        )
        return 1 / (1 + math.exp(-margin - self.models[dataset]["intercept"]))

    def screen(self, settings, review):
        probability = self.probability(settings, review)
        return review | {
            "probability": probability,
            "verdict": (
                "Deceptive" if probability >= settings["threshold"] else "Genuine"
            ),
            "trust_score": round_half_up(100 * (1 - probability), 1),
            "deceptive_pct": round_half_up(100 * probability, 1),
        }


def summary(scored_rows):
    deceptive_count = sum(row["verdict"] == "Deceptive" for row in scored_rows)
    return {
        "reviews": len(scored_rows),
        "deceptive": deceptive_count,
        "genuine": len(scored_rows) - deceptive_count,
        "pct_deceptive": 100 * deceptive_count / len(scored_rows),
        "avg_trust": sum(100 * (1 - row["probability"]) for row in scored_rows)
        / len(scored_rows),
    }


def histogram(scored_rows, group_column):
    bins = []
    for value, rows in group(scored_rows, group_column).items():
        counts = Counter(min(int(row["probability"] * 10), 9) * 10 for row in rows)
        for start in range(0, 100, 10):
            count = counts[start]
            bins.append(
                {
                    group_column: value,
                    "bin_start": start,
                    "predictions": count,
                    "share": count / len(rows),
                }
            )
    return bins


def displayed(review):
    return review | {
        "stars": "⭐" * review["rating"],
        "verified_mark": "✓" if review["verified_purchase"] else "—",
        "preview": strip(review["review_text"][:110]) + "…",
        "confidence_pct": review[
            "deceptive_pct" if review["verdict"] == "Deceptive" else "trust_score"
        ],
    }
