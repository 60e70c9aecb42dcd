"""Personal data in texts: exact patterns, and a conditional random field for the rest.

Patterns find email addresses, internet addresses, card numbers (with their check digit)
and international phone numbers. A linear-chain conditional random field then reads the
words that hold a digit, an at sign or ``name=value``, and those that follow the name of a
secret, such as ``password: ...``, in runs of neighbouring ones. It adds what the patterns
don't cover, such as local phone numbers, passwords, access keys and social security numbers. It judges
words by their shape and context, is trained on a small table of labelled sentences, and
is decoded by the Viterbi algorithm for many runs at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.common import share_with_workers, table, text_or_empty, written_spans
from pricepanel.llm.personal_examples import EXAMPLES

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "identity")
LABELS = ("other", *(f"{part} {kind}" for kind in KINDS for part in ("first", "next")))
# Longer runs of words are cut, and so many words are decoded at once.
RUN_WORDS = 500
AT_ONCE = 20_000
SPANS = "array<struct<kind: string, start: int, end: int>>"

Span = tuple[str, int, int]

EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is tried from its first digit only: later starts would match the same text.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A word that holds a digit, an at sign, or a name and its value.
TELLING = re.compile(r"(?<!\S)(?:[^\s0-9@]*+[0-9@]\S*+|[^\s=]++=[^\s=]\S*+)")
# The name of a secret up to its value, which may follow in the same word or in the next one.
SECRET_NAME = re.compile(r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key)[\"']?\s{0,2}[:=]\s{0,2}(?=[^\s:=])", re.I)
BLANK = re.compile(r"\s")
MARK = re.compile(r"\{(\w+)\|([^}]*)\}")
EDGES = "\"'.,;:!?<>[]{}|"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_check_digit(digits: str) -> bool:
    """The Luhn rule of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each at sign; the name reaches back as far as its characters go."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in EMAIL_NAME:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """What the exact patterns find, by start and then by kind."""
    found = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m.group().split("."))):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m.group())
        if 14 <= len(digits) <= 19 and passes_check_digit(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


class Run(NamedTuple):
    """Neighbouring telling words and what the model sees of each."""

    words: list[tuple[int, int]]
    features: list[list[str]]


def _size(n: int) -> str:
    return next((f"{low}+" for low in (20, 14, 10, 5) if n >= low), str(n))


def _shape(word: str) -> str:
    word = re.sub(r"[0-9]+", lambda m: "9" * min(len(m.group()), 4), word)
    return re.sub(r"[^\W\d_]+", lambda m: "A" if m.group().isupper() else "a", word)[:16]


def _features(word: str, before: list[str], after: str, named: bool) -> list[str]:
    """What the model sees of a word: shape, lengths, marks, check digit, neighbours, and if it is ``named`` a secret."""
    core, digits = word.strip(EDGES), _digits(word)
    name, _, value = core.partition("=")
    found = [
        "any",
        f"shape {_shape(core)}" if len(core) < 24 else "long",
        f"length {_size(len(core))}",
        f"digits {_size(len(digits))}",
        f"before {before[-1].strip(EDGES).lower() if before else ''}",
        f"two before {before[-2].strip(EDGES).lower() if len(before) > 1 else ''}",
        f"after {_shape(after)}",
    ]
    found += [f"holds {c}" for c in "@=+()-:%/#" if c in core]
    if 14 <= len(digits) <= 19 and len(digits) == len(core):
        found.append(f"check digit {passes_check_digit(digits)}")
    if re.fullmatch(r"[0-9a-f]{16,}", value or name) and not (value or name).isdigit():
        found.append("hexadecimal")
    if re.fullmatch(r"[0-9A-Z]{16,}", core) and not core.isdigit():
        found.append("capitals and digits")
    if value:
        found.append(f"name {name.lower()}")
    if named:
        found.append("named a secret")
    return found


def _named_secrets(text: str) -> set[tuple[int, int]]:
    """The words that hold the value after a secret's name."""
    found, done = set(), 0
    for m in SECRET_NAME.finditer(text):
        if m.end() < done:  # in the word before
            continue
        start = m.end()
        while start > done and not text[start - 1].isspace():
            start -= 1
        blank = BLANK.search(text, m.end())
        done = blank.start() if blank else len(text)
        found.add((start, done))
    return found


def runs(text: str) -> Iterator[Run]:
    """The runs of telling words in a text, with at most one space between neighbours and ``RUN_WORDS`` words."""
    groups: list[list[tuple[int, int]]] = []
    named = _named_secrets(text)
    for start, end in sorted(named.union(m.span() for m in TELLING.finditer(text))):
        if groups and len(groups[-1]) < RUN_WORDS and start - groups[-1][-1][1] == 1 and text[start - 1] == " ":
            groups[-1].append((start, end))
        else:
            groups.append([(start, end)])
    for words in groups:
        before = text[max(0, words[0][0] - 60) : words[0][0]].split()[-2:]
        texts = [text[a:b] for a, b in words]
        after = (text[words[-1][1] : words[-1][1] + 30].split() or [""])[0]
        context = [*before, *texts]
        shift = len(before)
        features = [
            _features(
                word,
                context[max(0, k + shift - 2) : k + shift],
                texts[k + 1] if k + 1 < len(texts) else after,
                words[k] in named,
            )
            for k, word in enumerate(texts)
        ]
        yield Run(words, features)


class FieldModel(NamedTuple):
    """Weights of features and of neighbouring labels."""

    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray


def _emissions(batch: Sequence[Run], features: dict[str, int], weights: np.ndarray) -> np.ndarray:
    """Scores by run, word and label; the rows of ``weights`` end with one of zeros for what is unknown."""
    words, width = max(len(r.words) for r in batch), 24
    index = np.full((len(batch), words, width), len(features))
    for i, run in enumerate(batch):
        for j, names in enumerate(run.features):
            index[i, j, : len(names)] = [features.get(name, len(features)) for name in names]
    return weights[index].sum(axis=2)


def _labelled(marked: str) -> tuple[list[Run], list[list[int]]]:
    """The runs of a marked sentence and the labels of their words."""
    text, spans, at = "", [], 0
    for m in MARK.finditer(marked):
        text += marked[at : m.start()]
        spans.append((m.group(1), len(text), len(text) + len(m.group(2))))
        text += m.group(2)
        at = m.end()
    text += marked[at:]
    labels = []
    found = list(runs(text))
    for run in found:
        of_run, inside = [], None
        for a, b in run.words:
            span = next((s for s in spans if a < s[2] and s[1] < b), None)
            of_run.append(LABELS.index(f"{'next' if span == inside else 'first'} {span[0]}") if span else 0)
            inside = span
        labels.append(of_run)
    return found, labels


def train(examples: Sequence[str] = EXAMPLES, steps: int = 300, rate: float = 0.1, ridge: float = 0.01) -> FieldModel:
    """Fit the field to labelled sentences by gradient steps on their likelihood."""
    batch, labels = [], []
    for marked in examples:
        found, of_runs = _labelled(marked)
        batch += found
        labels += of_runs
    names = {name: k for k, name in enumerate(sorted({f for r in batch for w in r.features for f in w}))}
    n, words, kinds = len(batch), max(len(r.words) for r in batch), len(LABELS)
    real = np.arange(words) < np.array([[len(r.words)] for r in batch])
    truth = np.zeros((n, words, kinds))
    for i, of_run in enumerate(labels):
        truth[i, np.arange(len(of_run)), of_run] = 1
    present = np.zeros((n, words, len(names)))
    for i, run in enumerate(batch):
        for j, of_word in enumerate(run.features):
            present[i, j, [names[f] for f in of_word]] = 1
    emission, transition = np.zeros((len(names), kinds)), np.zeros((kinds, kinds))
    squares = np.full_like(emission, 1e-6), np.full_like(transition, 1e-6)
    for _ in range(steps):
        score = present @ emission
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, words):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + transition, axis=1)
        for t in range(words - 2, -1, -1):
            onward = np.logaddexp.reduce(transition + (score + backward)[:, t + 1, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], onward, 0)
        total = np.logaddexp.reduce((forward + backward)[:, :1], axis=2)[..., None]
        expected = np.exp(forward + backward - total) * real[..., None]
        slope = [np.einsum("ntf,ntk->fk", present, expected - truth) + ridge * emission, ridge * transition]
        for t in range(1, words):
            pair = forward[:, t - 1, :, None] + transition + (score + backward)[:, t, None, :] - total
            slope[1] = slope[1] + (np.exp(pair) * real[:, t, None, None]).sum(0) - truth[:, t - 1].T @ truth[:, t]
        for weights, square, gradient in zip((emission, transition), squares, slope, strict=True):
            square += gradient**2
            weights -= rate * gradient / np.sqrt(square)
    return FieldModel(names, np.vstack([emission, np.zeros(kinds)]), transition)


def best_labels(model: FieldModel, found: Sequence[Run], cells: int = AT_ONCE) -> list[np.ndarray]:
    """The likeliest labels of each run; runs of like length are decoded together."""
    labels: list[np.ndarray] = [np.zeros(0, dtype=int)] * len(found)
    order = sorted(range(len(found)), key=lambda k: len(found[k].words), reverse=True)
    while order:
        words = len(found[order[0]].words)
        take = max(1, cells // words)
        chosen, order = order[:take], order[take:]
        score = _emissions([found[k] for k in chosen], model.features, model.emission)
        back = np.zeros(score.shape, dtype=np.int8)
        for t in range(1, words):
            paths = score[:, t - 1, :, None] + model.transition
            back[:, t] = paths.argmax(axis=1)
            score[:, t] += paths.max(axis=1)
        last = np.array([len(found[k].words) - 1 for k in chosen])
        rows, best = np.arange(len(chosen)), np.zeros((len(chosen), words), dtype=int)
        for t in range(words - 1, -1, -1):
            onward = back[rows, min(t + 1, words - 1), best[:, min(t + 1, words - 1)]]
            best[:, t] = np.where(t == last, score[:, t].argmax(axis=1), np.where(t < last, onward, 0))
        for row, k in enumerate(chosen):
            labels[k] = best[row, : last[row] + 1]
    return labels


def _added_spans(text: str, run: Run, labels: np.ndarray, base: list[Span]) -> Iterator[Span]:
    """Labelled words as spans without surrounding punctuation, if they don't touch a base span."""
    joined: list[Span] = []
    for (start, end), label in zip(run.words, labels, strict=True):
        if not label:
            continue
        part, kind = LABELS[label].split()
        if part == "next" and joined and joined[-1][0] == kind and joined[-1][2] == start - 1:
            joined[-1] = kind, joined[-1][1], end
        else:
            joined.append((kind, start, end))
    for kind, start, end in joined:
        if kind == "secret":
            name = SECRET_NAME.search(text, start, end)
            start = name.end() if name else max(start, text.rfind("=", start, end) + 1)
        while start < end and text[start] in EDGES:
            start += 1
        while start < end and text[end - 1] in EDGES:
            end -= 1
        if start < end and all(end <= a or b <= start for _, a, b in base):
            yield kind, start, end


def find_spans(model: FieldModel, texts: Sequence[str]) -> list[tuple[list[Span], list[Span]]]:
    """Per text the spans found by patterns, and all spans."""
    base = [base_spans(text) for text in texts]
    every = [list(spans) for spans in base]
    waiting: list[tuple[int, Run]] = []

    def decode() -> None:
        for (k, run), labels in zip(waiting, best_labels(model, [run for _, run in waiting]), strict=True):
            if labels.any():
                every[k] += _added_spans(texts[k], run, labels, base[k])
        waiting.clear()

    held = 0
    for k, text in enumerate(texts):
        for run in runs(text):
            waiting.append((k, run))
            held += len(run.words)
            if held >= AT_ONCE:
                decode()
                held = 0
    decode()
    return [(b, sorted(e, key=lambda s: (s[1], KINDS.index(s[0])))) for b, e in zip(base, every, strict=True)]


def personal_data(text: Column, spark: SparkSession, model: FieldModel | None = None) -> Column:
    """Per whole text a struct of ``base`` and ``spans``; places are code points, ends exclusive."""
    shared = share_with_workers(spark, tuple(model or train()))

    def rows(spans: list[Span]) -> list[dict]:
        return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]

    @F.pandas_udf(f"base {SPANS}, spans {SPANS}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = FieldModel(*shared.value)
        for texts in batches:
            found = find_spans(field, list(texts))
            yield pd.DataFrame({"base": [rows(b) for b, _ in found], "spans": [rows(s) for _, s in found]})

    return find(text)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its kind in brackets."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(text: Column, spark: SparkSession, model: FieldModel | None = None) -> Column:
    """Each whole text with its personal data replaced by the kind in brackets."""
    shared = share_with_workers(spark, tuple(model or train()))

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        field = FieldModel(*shared.value)
        for texts in batches:
            found = find_spans(field, list(texts))
            yield pd.Series([masked(t, spans) for t, (_, spans) in zip(texts, found, strict=True)], dtype=object)

    return mask(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` spans and all ``spans`` of every row; a null text counts as empty."""
    found = personal_data(text_or_empty(), docs.sparkSession)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.base", "found.spans")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by kind, a digest of the spans found by patterns, and all spans of every document."""
    found = find_personal_data(table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written_spans("base"), 256).alias("base_sha256"), written_spans("spans").alias("spans"))
