"""Secret scan: fixed rules, and a character network that judges what the rules leave.

Three rules find credentials by their written form. Every other long run of key-like
characters that has a digit is a candidate, and so is any value of six or more characters
that follows a word for a credential: a convolutional network reads it together with the
text around it and scores how much it looks like a secret. The network is written and
trained in numpy on candidates that the rules found or that are plainly harmless, topped up
with generated ones. What is neither stays unlabelled, as it may be a secret unknown to the
rules. Scores are calibrated on
findings kept aside, and each kind of candidate has a threshold that still recalls the
wanted share of the secrets kept aside.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.text import SharedModel, sample_rows

#: The rules' kinds in the order that findings at the same place are listed.
RULES = ("assign", "access", "hex")
LEARNED = "learned"

# ASCII matching keeps letters such as the long s from passing as upper case.
_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ASSIGN_LENGTH = 6
_KEY_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DIGIT = re.compile(r"[0-9]")
_CREDENTIAL_HINTS = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "key", "credential", "bearer")
_CREDENTIAL = re.compile(
    r"""(?ai:passwords?|passwd|passphrase|passcode|pwd|secret|token|key|credentials?|bearer)["']?"""
    r"""(?:\s{0,4}[:=]{1,2}>?\s{0,4}|\s(?ai:is|was)[\s:]{1,3}|\s)["'`]?([A-Za-z0-9!#$%&*+./=?@^_~-]{6,})"""
)
_QUOTED = re.compile(
    r"""(?ai:passwords?|passwd|passphrase|passcode|pwd|secret|token|key|credentials?)["']?"""
    r"""\s{0,4}[:=]{1,2}>?\s{0,4}(["'`])((?:(?!\1)[^\r\n]){6,})\1"""
)
_NUMBER = re.compile(r"[0-9+/_=-]+")
_SLUG = re.compile(r"(?:[A-Za-z]?[a-z]{0,14}[0-9]{0,4}[+/_=-]+)+[A-Za-z]?[a-z]{0,14}[0-9]{0,4}")

BEFORE, VALUE, AFTER = 20, 40, 8
_WIDTH = BEFORE + VALUE + AFTER

#: Documents and findings that the network learns from at most, and longest such text.
TRAINING_DOCUMENTS = 10_000
TRAINING_FINDINGS = 4_000
TRAINING_TEXT_BYTES = 50_000
MIN_RECALL = 0.98

Span = tuple[int, int, str]


def rule_spans(text: str, runs: Sequence[tuple[int, int]] | None = None) -> list[Span]:
    """``(start, end, kind)`` of all rule findings, by start and then by kind.

    Matches of a kind are leftmost and do not overlap; too short ones are dropped after
    matching. Access keys and hexadecimal strings lie within runs of key characters.
    """
    lowered = text.lower()
    found = []
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= _ASSIGN_LENGTH]
    for start, end in key_runs(text) if runs is None else runs:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text, start, end)]
        found += [(*m.span(), "hex") for m in _HEX.finditer(text, start, end)]
    return sorted(found, key=lambda s: (s[0], RULES.index(s[2])))


def key_runs(text: str) -> list[tuple[int, int]]:
    """Longest runs of 16 or more key characters."""
    return [m.span() for m in _KEY_RUN.finditer(text)]


def named_values(text: str) -> list[tuple[int, int]]:
    """Values of six or more characters right after a word for a credential; within quotes
    they can hold spaces."""
    lowered = text.lower()
    if not any(hint in lowered for hint in _CREDENTIAL_HINTS):
        return []
    found = [(m.start(1), m.start(1) + len(m[1].rstrip(".?="))) for m in _CREDENTIAL.finditer(text)]
    return [(start, end) for start, end in found if end - start >= 6] + [m.span(2) for m in _QUOTED.finditer(text)]


def candidates(text: str, runs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs that have a digit, without the signs that only lead or trail, and named values.

    Where a run and a named value overlap, they are one candidate.
    """
    found = named_values(text)
    for start, end in runs:
        value = text[start:end]
        if _DIGIT.search(value):
            start += len(value) - len(value.lstrip("+/_=-"))
            found.append((start, start + len(value.strip("+/_=-"))))
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


# ---------------------------------------------------------------- the network


def _symbols(text: str) -> np.ndarray:
    """Printable ASCII as 1 to 95, everything else as 96."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 31, 96)


def finding_windows(text: str, start: int, end: int) -> np.ndarray:
    """Rows of symbols for a candidate: text before, up to 40 characters of it, text after.

    A longer candidate gives several rows, so all of it is read. Symbols of the candidate
    itself are set apart from those around it; 0 fills what is missing.
    """
    before = _symbols(text[max(0, start - BEFORE) : start])
    after = _symbols(text[end : end + AFTER])
    value = _symbols(text[start:end]) + 97
    rows = np.zeros((max(1, -(-len(value) // VALUE)), _WIDTH), np.int64)
    rows[:, BEFORE - len(before) : BEFORE] = before
    rows[:, BEFORE + VALUE : BEFORE + VALUE + len(after)] = after
    for i, row in enumerate(rows):
        part = value[i * VALUE : (i + 1) * VALUE]
        row[BEFORE : BEFORE + len(part)] = part
    return rows


def character_kind(value: str) -> str:
    """The candidate's alphabet, which decides its threshold."""
    if value.isdigit():
        return "digits"
    if re.fullmatch(r"[0-9a-f]+", value):
        return "hex"
    return "capitals" if value.isupper() else "mixed"


@dataclass
class SecretModel:
    """A convolution over characters, its largest response per filter, and one output."""

    filters: np.ndarray  # taps x symbols x filters
    shift: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter to every row, and where it occurred."""
        taps, places = len(self.filters), rows.shape[1] - len(self.filters) + 1
        total = self.filters[0][rows[:, :places]]
        for k in range(1, taps):
            total += self.filters[k][rows[:, k : k + places]]
        at = total.argmax(axis=1)
        best = np.take_along_axis(total, at[:, None, :], axis=1)[:, 0]
        return np.maximum(best + self.shift, 0), at

    def scores(self, text: str, spans: Sequence[tuple[int, int]]) -> list[float]:
        """Calibrated probability of every candidate; the highest of its rows counts."""
        found = []
        for start, end in spans:
            rows = finding_windows(text, start, end)
            logits = [self.respond(rows[i : i + 256])[0] @ self.output for i in range(0, len(rows), 256)]
            logit = max(float(part.max()) for part in logits) + self.bias
            found.append(float(1 / (1 + np.exp(-np.clip(self.slope * logit + self.offset, -40, 40)))))
        return found

    def spans(self, text: str | None) -> list[Span]:
        """All findings of a text: those of the rules, and the candidates judged secret."""
        text = text or ""
        runs = key_runs(text)
        found = rule_spans(text, runs)
        possible = candidates(text, runs)
        free = [c for c in possible if not _overlaps(c, found)]
        partly = [c for c in possible if _overlaps(c, found)]
        found += [(*rest, LEARNED) for c in partly for rest in uncovered_parts(text, c, found)]
        for (start, end), score in zip(free, self.scores(text, free)):
            if score >= self.thresholds.get(character_kind(text[start:end]), self.thresholds["all"]):
                found.append((start, end, LEARNED))
        order = (*RULES, LEARNED)
        return sorted(found, key=lambda s: (s[0], order.index(s[2])))


def _overlaps(candidate: tuple[int, int], found: Sequence[Span]) -> bool:
    return any(start < candidate[1] and candidate[0] < end for start, end, _ in found)


def uncovered_parts(text: str, candidate: tuple[int, int], found: Sequence[Span]) -> list[tuple[int, int]]:
    """The parts of a candidate that belong to a secret of which the rules found only some.

    What follows an assigned value without a break is part of it. So is what touches a key with
    a letter or digit, or isn't plainly harmless; a path or name around a key is left alone.
    """
    rest, at = [], candidate[0]
    near = sorted(s for s in found if s[0] < candidate[1] and candidate[0] < s[1])
    for i, (start, end, kind) in enumerate([*near, (candidate[1], candidate[1], "")]):
        if start > at:
            part = text[at:start]
            after_value = i > 0 and near[i - 1][2] == "assign"
            touches = (i > 0 and part[0].isalnum()) or (kind in ("access", "hex") and part[-1].isalnum())
            if after_value or touches or (kind != "assign" and not plainly_harmless(part)):
                rest.append((at, start))
        at = max(at, end)
    return rest


def plainly_harmless(value: str) -> bool:
    """True for plain numbers, and for slugs and paths of words and short numbers."""
    return bool(_NUMBER.fullmatch(value) or _SLUG.fullmatch(value))


def labelled_findings(text: str | None) -> Iterator[tuple[str, int, int, int]]:
    """``(surrounding text, start, end, label)`` of the candidates whose label is known.

    It is 1 if a rule found the candidate, and 0 if it is plainly harmless and no word for a
    credential names it. Each is given a second time without the text before it, so that the
    value itself is learned and not only the words that the rules go by.
    """
    text = text or ""
    runs = key_runs(text)
    found, named = rule_spans(text, runs), named_values(text)
    for start, end in candidates(text, runs):
        secret = _overlaps((start, end), found)
        if secret or (plainly_harmless(text[start:end]) and not any(s < end and start < e for s, e in named)):
            low = max(0, start - BEFORE)
            yield text[low : end + AFTER], start - low, end - low, int(secret)
            value = text[start:end].rstrip("=").rpartition("=")[2] if secret else text[start:end]
            yield value + text[end : end + AFTER], 0, len(value), int(secret)


def generated_findings(count: int, random: np.random.Generator) -> list[tuple[str, int, int, int]]:
    """Made-up keys and passwords (label 1) and harmless identifiers and words (label 0), half of each."""
    letters, digits = list(string.ascii_letters + string.digits), list(string.digits)
    words = ["release", "notes", "chapter", "page", "item", "order", "report", "image", "draft", "garden", "summer", "window"]
    plain = ["required", "policy", "holders", "economy", "invalid", "missing", "meeting", "changed", "between", "protected",
             "incorrect", "optional", "features", "economics", "findings", "should", "forgotten", "expired", "stored"]
    names = ["password", "pwd", "passphrase", "secret", "token", "key", "credential", "Password", "passcode"]
    found = []
    for i in range(count):
        name, secret = str(random.choice(names)), i % 2
        if i % 4 == 1:
            before = str(random.choice(["Bearer ", "private key: ", "client key is ", "credential=", "use key ", "see ", "the "]))
            value = "".join(random.choice(letters, int(random.integers(20, 45)))) + str(random.integers(10))
        elif i % 4 == 3:
            before = name + str(random.choice(["=", ": ", " is ", " = ", " was ", " "]))
            # Half of them are built on invented words, so that not only known ones are learned.
            syllables = "".join(random.choice(list("bdfghklmnprstv")) + random.choice(list("aeiou")) for _ in range(3))
            word = str(random.choice([random.choice(words), syllables + str(random.choice(["", "n", "r", "t"]))]))
            value = [
                word.title() + str(random.integers(10, 3000)) + str(random.choice(["", "x", "!"])),
                word + str(random.integers(10, 1000)),
                "".join(random.choice(list(string.ascii_letters), int(random.integers(8, 24)))),
                word.title() + str(random.choice(words)).title(),
            ][int(random.integers(4))]
        elif i % 4 == 0:
            before = str(random.choice(["see ", "number ", "the ", "file ", "on "]))
            slug = "-".join([*random.choice(words, 3), str(random.integers(1, 10_000))])
            value = "".join(random.choice(digits, int(random.integers(16, 20)))) if i % 8 else slug
        else:
            before = name + str(random.choice([" is ", " was ", " ", " "]))
            value = str(random.choice(plain))
        before = str(random.choice(["", "", "the ", "with ", "my "])) + before
        after = str(random.choice([" and", ".", ",", "\n", ""]))
        found.append((before + value + after, len(before), len(before) + len(value), secret))
    return found


def train(
    findings: Sequence[tuple[str, int, int, int]],
    min_recall: float = MIN_RECALL,
    epochs: int = 8,
    rate: float = 0.01,
    batch: int = 64,
    taps: int = 5,
    filters: int = 24,
    seed: int = 3,
) -> SecretModel:
    """Fit the network to ``(text, start, end, label)`` findings of both labels.

    One value in five is kept aside to calibrate the scores and to set the thresholds.
    """
    random = np.random.default_rng(seed)
    rows = np.stack([finding_windows(*f[:3])[0] for f in findings])
    labels = np.array([f[3] for f in findings], np.float64)
    # A value is kept aside with all its findings, so that none of them was learned.
    values = [f[0][f[1] : f[2]].rstrip("=").rpartition("=")[2] for f in findings]
    aside = np.array([zlib.crc32(v.encode("utf-8", "surrogatepass")) % 5 == 0 for v in values])
    weights = [
        random.normal(0, 0.1, (taps, 194, filters)), np.zeros(filters), random.normal(0, 0.3, filters), np.zeros(1)
    ]
    weights = [w.astype(np.float32) for w in weights]
    model = SecretModel(*weights[:3])
    learned = np.flatnonzero(~aside)
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for picked in np.array_split(random.permutation(learned), max(1, len(learned) // batch)):
            best, at = model.respond(rows[picked])
            error = (1 / (1 + np.exp(-(best @ weights[2] + weights[3]))) - labels[picked]) / max(1, len(picked))
            back = (error[:, None] * weights[2] * (best > 0)).astype(np.float32)
            d_filters = np.zeros_like(weights[0])
            for k in range(taps):
                seen = np.take_along_axis(rows[picked], at + k, axis=1)
                np.add.at(d_filters[k], (seen, np.arange(filters)), back)
            gradients = [d_filters, back.sum(axis=0), best.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    model.bias = float(weights[3][0])
    _calibrate(model, [findings[i] for i in np.flatnonzero(aside)], rows[aside], labels[aside], min_recall)
    return model


def _calibrate(model: SecretModel, findings: Sequence, rows: np.ndarray, labels: np.ndarray, min_recall: float) -> None:
    """Fit slope and offset of the log odds to findings kept aside, then the thresholds."""
    logits = model.respond(rows)[0] @ model.output + model.bias
    # Smoothed targets keep the slope finite when the labels separate perfectly.
    secrets = labels.sum()
    wanted = np.where(labels == 1, (secrets + 1) / (secrets + 2), 1 / (len(labels) - secrets + 2))
    for _ in range(2000):
        error = 1 / (1 + np.exp(-(model.slope * logits + model.offset))) - wanted
        model.slope -= 0.05 * float((error * logits).mean()) if len(logits) else 0.0
        model.offset -= 0.05 * float(error.mean()) if len(logits) else 0.0
    scores = 1 / (1 + np.exp(-(model.slope * logits + model.offset)))
    kinds = np.array([character_kind(f[0][f[1] : f[2]]) for f in findings])
    for kind in ("all", *sorted(set(kinds.tolist()))):
        same = (kinds == kind) | (kind == "all")
        own, others = scores[(labels == 1) & same], scores[(labels == 0) & same]
        if kind == "all" or len(own) >= 20:
            highest = float(np.quantile(own, 1 - min_recall, method="lower")) if len(own) else 1.0
            harmless = float(others.max()) if len(others) else 0.0
            # Where nothing harmless scores that high, the middle of the gap is safer for
            # secrets unlike those seen. No threshold lies above the score that keeps the
            # wanted recall; 0.5 is the least only where no secret was kept aside.
            threshold = highest if harmless >= highest else (harmless + highest) / 2
            model.thresholds[kind] = threshold if len(own) else max(0.5, threshold)


# ---------------------------------------------------------------- over tables


def train_on_documents(
    docs: DataFrame, text: str = "text", documents: int = TRAINING_DOCUMENTS, findings: int = TRAINING_FINDINGS
) -> SecretModel:
    """Fit the network to the findings of at most ``documents`` texts of ``docs``.

    Texts of at most 50,000 bytes are drawn and at most ``findings`` of their findings are
    used, so the sample has a fixed bound. At least half as many generated findings are added;
    they alone make the model of a table without any.
    """

    @F.pandas_udf("array<struct<text: string, start: int, end: int, label: int>>")
    def label(texts: pd.Series) -> pd.Series:
        return pd.Series([list(labelled_findings(t)) for t in texts], dtype=object)

    short = docs.select(F.col(text).alias("text")).where(F.octet_length("text") <= TRAINING_TEXT_BYTES)
    drawn = sample_rows(short.where(F.length("text") >= _ASSIGN_LENGTH), F.col("text"), documents)
    found = (
        drawn.select(F.explode(label("text")).alias("f"))
        .select("f.*")
        .distinct()
        .orderBy(F.xxhash64("text", "start"), "text", "start")
        .limit(findings)
        .collect()
    )
    made = generated_findings(max(2000, len(found) // 2), np.random.default_rng(11))
    return train([*map(tuple, found), *made])


def secret_spans(docs: DataFrame, model: SecretModel, text: str = "text") -> Column:
    """``array<struct<kind, start, end>>`` of every whole text of ``docs``, by start.

    Positions count code points and ends are exclusive. Null and empty texts have none, and
    very long ones are read whole. Each row is judged by its own text, so repeated rows get the
    same spans; an empty table gives none, and other columns are ignored.
    """
    shared = SharedModel(docs.sparkSession, model)

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[(k, s, e) for s, e, k in shared.value.spans(t)] for t in texts], dtype=object)

    return scan(docs[text])


def redact(text: str, spans: Sequence[tuple[int, int]], mark: str = "[secret]") -> str:
    """The text with every span, or group of overlapping spans, replaced by ``mark``."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted_text(docs: DataFrame, model: SecretModel, text: str = "text") -> Column:
    """Every text of ``docs`` without its secrets, whatever its length; null stays null.

    Repeated rows get the same text, and other columns are ignored."""
    shared = SharedModel(docs.sparkSession, model)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [None if t is None else redact(t, [s[:2] for s in shared.value.spans(t)]) for t in texts], dtype=object
        )

    return clean(docs[text])
