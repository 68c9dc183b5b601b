"""Unoptimized Python reference implementations for library results that cannot be expressed in SQL."""

import html
import json
import math
import re
import unicodedata
from collections import Counter
from datetime import UTC, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.helpers import stored

DATE_FORMATS = (
    *(
        f"%Y-%m-%d{sep}%H:%M:%S{fraction}{zone}"
        for sep in "T "
        for fraction in ("", ".%f")
        for zone in ("", "%z")
    ),
    *(
        f"{weekday}%d %b %Y %H:%M:%S{zone}"
        for weekday in ("", "%a, ")
        for zone in (" %z", " GMT", "")
    ),
    *(
        "%Y%m%dT%H%M%SZ",
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%B %d, %Y",
        "%b %d, %Y",
        "%d %B %Y",
        "%Y-%m",
        "%Y",
    ),
)


def parse_date(text):
    for date_format in DATE_FORMATS:
        try:
            parsed = datetime.strptime((text or "").strip(), date_format)
        except ValueError:
            continue
        return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    return None


def article_text(row):
    return f"{row['title'] or ''} {row['description'] or ''}"


def normalize(text, language):
    text = (text or "").lower()
    if language in ("en", "fr", "es", "pt"):
        text = "".join(
            char
            for char in unicodedata.normalize("NFKD", text)
            if not unicodedata.combining(char)
        )
    if language == "ar":
        text = text.translate({0x649: 0x64A, **dict.fromkeys(range(0x64B, 0x653))})
    return " ".join(text.split())


def search_articles(data_dir):
    for response in {
        row["response_id"]: row for row in stored(data_dir, "search_responses")
    }.values():
        try:
            articles = (
                json.loads(response["body"])["articles"]
                if response["status"] == 200
                else None
            )
        except (ValueError, TypeError, KeyError):
            continue
        for position, article in enumerate(articles or (), start=1):
            yield {
                "source": "search",
                "payload_id": response["response_id"],
                "position": position,
                "source_name": None,
                "description": None,
                "year": response["month_start"].year,
                "month": response["month_start"].month,
                "published_at": parse_date(article.get("seendate")),
                "tone": (
                    float(article["tone"])
                    if isinstance(article.get("tone"), int | float)
                    else None
                ),
                **{name: response[name] for name in ("country", "topic")},
                **{
                    name: article.get(name)
                    for name in ("title", "url", "domain", "language")
                },
            }


def _node_text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_node_text, node.childNodes))


def _entry_nodes(body):
    for text in (body, html.unescape(body)):
        try:
            document = minidom.parseString(text)
        except ExpatError:
            continue
        return document.getElementsByTagNameNS(
            "*", "item"
        ) or document.getElementsByTagNameNS("*", "entry")
    return []


def feed_entries(data_dir):
    for fetch in {
        row["fetch_id"]: row for row in stored(data_dir, "feed_fetches")
    }.values():
        if fetch["status"] is None or fetch["status"] >= 400:
            continue
        for position, node in enumerate(
            _entry_nodes(fetch["body"] or "")[:100], start=1
        ):
            entry = {
                "position": position,
                "title": "",
                "description": "",
                "url": "",
                "published_at": None,
            }
            for child in node.childNodes:
                text = _node_text(child).strip()
                match child.localName:
                    case "title":
                        entry["title"] = html.unescape(text)
                    case "description" | "summary":
                        entry["description"] = html.unescape(text)
                    case "link":
                        entry["url"] = (
                            child.getAttribute("href")
                            if child.hasAttribute("href")
                            else text
                        )
                    case "pubDate" | "published":
                        entry["published_at"] = text
            yield entry | {
                name: fetch[name] for name in ("fetch_id", "feed_name", "fetched_at")
            }


def feed_articles(data_dir):
    countries = {
        row["name"]: row["value"]
        for row in stored(data_dir, "collector_settings")
        if row["kind"] == "feed"
    }
    for entry in feed_entries(data_dir):
        name = entry.pop("feed_name")
        published = parse_date(entry["published_at"])
        if name in countries and not (
            published and entry["fetched_at"] - published > timedelta(days=365)
        ):
            yield entry | {
                "source": "feed",
                "source_name": name,
                "country": countries[name],
                "year": published and published.year,
                "month": published and published.month,
                "published_at": published,
                "language": "unknown",
            }


def keyword_scores(row, topics):
    text, scores = article_text(row).lower(), []
    for topic in sorted(topics, key=lambda topic: topic["label"]):
        language = (
            row["language"]
            if any(entry["lang"] == row["language"] for entry in topic["keywords"])
            else "en"
        )
        scores.append(
            sum(
                entry["keyword"] in text
                for entry in topic["keywords"]
                if entry["lang"] == language
            )
        )
    return scores


def training_union(data_dir, min_confidence_pct=50):
    topics = stored(data_dir, "topics")
    examples = [
        (
            "manual",
            row["line_id"],
            normalize(row["text"], row["language_code"]),
            row["label"],
        )
        for row in stored(data_dir, "manual_labels")
        if row["label"] in range(6)
    ]
    for row in stored(data_dir, "regional_articles"):
        scores = keyword_scores(row, topics)
        if max(scores) > 0 and 100 * max(scores) >= min_confidence_pct * sum(scores):
            text = normalize(article_text(row), row["language"])
            examples.append(("keyword", row["row_id"], text, scores.index(max(scores))))
    return [
        dict(zip(("origin", "example_id", "text", "label"), example, strict=True))
        for example in examples
    ]


class ExactClassifier:
    """Reference classifier that minimizes the same objective to a tight tolerance by accelerated gradient descent."""

    def __init__(self, examples, stop_words=()):
        self.stop_words = stop_words
        texts = [row["text"] for row in examples]
        labels = np.array([row["label"] for row in examples])
        term_counts = Counter(term for text in texts for term in self._terms(text))
        doc_freq = Counter(term for text in texts for term in set(self._terms(text)))
        eligible_terms = [
            term for term in doc_freq if 2 <= doc_freq[term] <= 0.8 * len(texts)
        ]
        vocabulary = sorted(
            eligible_terms, key=lambda term: (-term_counts[term], term)
        )[:10_000]
        self.index = {
            term: position for position, term in enumerate(vocabulary, start=1)
        }
        self.idf = {
            term: 1 + math.log((1 + len(texts)) / (1 + doc_freq[term]))
            for term in vocabulary
        }
        self.labels = np.unique(labels)
        self.weights = self._solve(
            self._cells(texts), (labels == self.labels[:, None]).astype(float)
        )

    def probabilities(self, texts):
        return self._softmax(self.weights, self._cells(texts)).T

    def predict(self, texts):
        return self.labels[self.probabilities(texts).argmax(axis=1)]

    def _terms(self, text):
        words = [
            word
            for word in re.findall(r"\w\w+", text.lower())
            if word not in self.stop_words
        ]
        return words + [
            f"{first} {second}" for first, second in zip(words, words[1:], strict=False)
        ]

    def _cells(self, texts):
        """Return TF-IDF features as COO (rows, columns, values); column 0 is a small constant for the intercept."""
        entries = []
        for row, text in enumerate(texts):
            counts = Counter(term for term in self._terms(text) if term in self.index)
            tfidf = {
                term: (1 + math.log(count)) * self.idf[term]
                for term, count in counts.items()
            }
            l2_norm = math.hypot(*tfidf.values())
            entries += [
                (row, 0, 0.1),
                *[
                    (row, self.index[term], value / l2_norm)
                    for term, value in tfidf.items()
                ],
            ]
        return tuple(map(np.array, zip(*entries, strict=True)))

    @staticmethod
    def _softmax(weights, features):
        rows, columns, values = features
        exp_logits = np.exp(
            [
                np.bincount(rows, values * coefficients[columns])
                for coefficients in weights
            ]
        )
        return exp_logits / exp_logits.sum(axis=0)

    def _solve(self, features, targets):
        rows, columns, values = features
        n_features = len(self.index) + 1
        sample_weights = (
            targets.shape[1] / (len(targets) * targets.sum(axis=1))
        ) @ targets
        eigenvector = np.ones(n_features)
        for _ in range(20):
            projection = sample_weights * np.bincount(
                rows, values * eigenvector[columns] / np.linalg.norm(eigenvector)
            )
            eigenvector = np.bincount(columns, values * projection[rows], n_features)
        lipschitz = 1 + np.linalg.norm(eigenvector) / 2
        weights = lookahead = np.zeros((len(targets), n_features))
        while True:
            residuals = (self._softmax(lookahead, features) - targets) * sample_weights
            gradient = np.array(
                [
                    np.bincount(columns, values * residual[rows], n_features)
                    for residual in residuals
                ]
            )
            gradient[:, 1:] += lookahead[:, 1:]
            if np.abs(gradient).max() < 1e-5:
                return lookahead
            weights, prev_weights = lookahead - gradient / lipschitz, weights
            lookahead = weights + (1 - 1.5 / math.sqrt(lipschitz + 2)) * (
                weights - prev_weights
            )
