"""Personal data in texts: labelers vote, expectation-maximisation weighs them.

Addresses, numbers and keys are proposed by patterns.  Labelers that look at
a candidate's form, its check digit, the words before it (a gazetteer) and its
surroundings vote on it or abstain.  No true labels are needed: over the
whole corpus, expectation-maximisation finds how reliable each labeler is, and
a logistic classifier trained on its estimates decides on each span.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
KEY = re.compile(r"\b(?=[A-Za-z]*[0-9])[A-Za-z0-9_]{20,}")
#: Kinds in the order in which spans are listed; the first four follow fixed rules.
KINDS = ("email", "ip", "card", "phone", "number", "secret")
#: Words that announce personal data or credentials.
GAZETTEER = re.compile(r"(?:account|api|card|contact|email|iban|key|mail|mobile|pass|passport|password|phone|secret|ssn|tel|token|visa)\W*$", re.I)
#: Words that announce other numbers and codes.
HARMLESS = re.compile(r"(?:build|commit|hash|isbn|issn|line|md5|order|page|part|sha1|sha256|version|year)\W*$", re.I)
VOTERS = ("form", "check", "gazetteer", "harmless", "context")


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    twice = str.maketrans("0123456789", "0246813579")
    return (sum(map(int, digits[-1::-2])) + sum(map(int, digits[-2::-2].translate(twice)))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@`` so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that follow the fixed rules, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def candidates(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Other long numbers and keys, apart from each other and from ``base``."""
    taken = sorted((a, b) for _, a, b in base)
    found, at = [], 0
    more = [("number", *m.span()) for m in NUMBER.finditer(text) if m.end() - m.start() >= 9]
    more += [("secret", *m.span()) for m in KEY.finditer(text) if not m[0].isdigit()]
    last = 0
    for kind, start, end in sorted(more, key=lambda s: (s[1], -s[2])):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= last and (at == len(taken) or taken[at][0] >= end):
            found.append((kind, start, end))
            last = end
    return found


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    """For each of VOTERS 1 (personal), -1 (not) or 0 (no opinion)."""
    span, before = text[start:end], text[max(0, start - 24):start]
    digits = sum(c.isdigit() for c in span)
    if kind == "secret":
        form = 1 if len(set(span)) >= 10 and digits >= 4 else -1
    elif kind == "number":
        form = 1 if 13 <= digits <= 19 else -1
    else:
        form = 1
    check = 0 if kind in ("secret", "phone", "email", "ip") else 1 if luhn("".join(c for c in span if c.isdigit())) else 0
    # A number among other numbers is likely part of a table.
    around = (text[max(0, start - 12):start] + text[end:end + 12])
    context = -1 if sum(c.isdigit() for c in around) >= 4 else 1 if any(c.isalpha() for c in around) else 0
    return form, check, int(bool(GAZETTEER.search(before))), -int(bool(HARMLESS.search(before))), context


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Chance that candidates with each pattern of votes are personal.

    Expectation-maximisation for labelers that err independently: starting
    from the majority, reliabilities follow from the chances and these from
    the reliabilities.
    """
    chance = np.clip(0.5 + patterns.sum(axis=1) * 0.15, 0.05, 0.95)
    options = np.array([-1, 0, 1])
    cast = (patterns[:, :, None] == options).astype(float)
    for _ in range(steps):
        sides = []
        for weight in (counts * chance, counts * (1 - chance)):
            rate = (np.einsum("p,pvo->vo", weight, cast) + 1) / (weight.sum() + 3)
            sides.append(np.log(weight.sum() + 1) + np.einsum("pvo,vo->p", cast, np.log(rate)))
        chance = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -30, 30)))
    return chance


def inputs(kinds: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """The classifier's inputs: the candidate's kind and its votes."""
    return np.concatenate([np.eye(len(KINDS))[kinds], patterns == 1, patterns == -1], axis=1)


def train(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weights of the span classifier, from the votes on all candidates of ``docs``.

    Only the count of each pattern of votes leaves the tasks; there are at
    most a few hundred patterns.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in filter(None, (x.as_py() for x in batch.column(0))):
                base = base_spans(text)
                seen.update((KINDS.index(kind), *votes(text, kind, a, b)) for kind, a, b in base + candidates(text, base))
        yield pa.RecordBatch.from_arrays([pa.array(list(map(list, seen)), pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], ["pattern", "n"])

    rows = docs.select(text_col).mapInArrow(count, "pattern array<int>, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    if not rows:
        return np.zeros(len(KINDS) + 2 * len(VOTERS))
    found, counts = np.array([r["pattern"] for r in rows]), np.array([r["n"] for r in rows], float)
    chance, x = estimate(found[:, 1:], counts), inputs(found[:, 0], found[:, 1:])
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (share * (chance - p)) - 1e-3 * weights)
    return weights


def personal_spans(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` per row: spans of ``(kind, start, end, base)``, by kind and start.

    Offsets are code points, end exclusive.  Spans under the fixed rules
    (``base``) always stay; the classifier adds others.  Null and empty texts
    have no spans.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
        for batch in batches:
            out = []
            for text in (x.as_py() or "" for x in batch.column(1)):
                base = base_spans(text)
                more = candidates(text, base)
                if more:
                    x = inputs(np.array([KINDS.index(k) for k, _, _ in more]), np.array([votes(text, *span) for span in more]))
                    more = [span for span, score in zip(more, x @ weights) if score > 0]
                found = [(*span, True) for span in base] + [(*span, False) for span in sorted(more, key=lambda s: (KINDS.index(s[0]), s[1]))]
                out.append([dict(zip(("kind", "start", "end", "base"), span)) for span in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], [id_col, "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(find, f"`{id_col}` {kind}, spans array<struct<kind:string,start:long,end:long,base:boolean>>")
