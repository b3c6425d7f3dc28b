"""Find licence notices and machine-readable licence tags in texts, and judge how open the stated terms are.

An Aho-Corasick automaton finds all notice phrases and the tag ``SPDX-License-Identifier`` in one pass over a
text's words. The licence expression behind a tag is parsed with the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.texts import with_rows
from stockyard.sources.tables import read_table

# Notice phrases, as words in lower case, with the label that each stands for.
STANDARD_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
FURTHER_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"

# How freely work under a label may be reused, from 0 (not at all) to 1 (any use); other labels count as 0.5.
OPENNESS = {
    "public-domain": 1.0, "unlicense": 1.0, "cc0": 1.0, "0bsd": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "apache": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2,
    "reserved": 0.0,
}
UNKNOWN_OPENNESS, EXCEPTION_BONUS = 0.5, 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Words are runs of a-z, 0-9 and all characters beyond ASCII, after A-Z became lower case.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))
_EXPRESSION = re.compile(rb"spdx[^a-z0-9\x80-\xff]+license[^a-z0-9\x80-\xff]+identifier[ \t:]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[a-z0-9.+\-]+")
NOTICES = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase, label in {**STANDARD_NOTICES, **FURTHER_NOTICES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def license_label(identifier: str) -> str:
    """The family of a licence identifier: ``gpl`` for ``gpl-3.0-or-later``, ``cc0`` for ``cc0-1.0``."""
    return re.sub(r"-(clause|only|or-later)$|(?<!\bcc)-?\d+(\.\d+)*(-.*)?\+?$", "", identifier) or identifier


def postfix(expression: str) -> list[str]:
    """Shunting-yard: operands and operators of a licence expression in the order to evaluate them.

    Reading ends where the text stops being an expression, as prose may follow a tag on its line. Missing
    operands and unmatched parentheses are left out.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression.lower()):
        if token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in PRECEDENCE:
            if operand_next:
                break
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif operand_next:
            output.append(token)
            operand_next = False
        else:
            break
    return output + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[float | None, set[str]]:
    """Openness of a licence expression and the labels in it.

    ``and`` binds to the stricter side, ``or`` lets the user choose the freer one, ``with`` adds an exception
    that loosens the licence a little. An empty or unreadable expression gives None.
    """
    stack: list[tuple[float, set[str]]] = []
    for token in postfix(expression):
        if token not in PRECEDENCE:
            label = license_label(token)
            stack.append((OPENNESS.get(label, UNKNOWN_OPENNESS), {label}))
        elif len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append((min(1.0, left[0] + EXCEPTION_BONUS), left[1]))
            else:
                stack.append(((min if token == "and" else max)(left[0], right[0]), left[1] | right[1]))
    return stack[-1] if stack else (None, set())


def scan_text(text: str | None) -> tuple[int, list[dict], list[str], float]:
    """Number of words, notices with the word they start at, labels of licence tags, and openness of a text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.translate(_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    notices, tagged, word, seen = [], False, 0, 0
    for end, (phrase, label) in _automaton().iter(line):
        start = end - len(phrase) - 1
        if start < seen:  # a longer phrase may start before one that ended earlier
            word, seen = 0, 0
        word, seen = word + line.count(" ", seen, start), start
        if phrase == TAG:
            tagged = True
        else:
            notices.append({"phrase": phrase, "label": label, "word": word})
    scores = [OPENNESS.get(x["label"], UNKNOWN_OPENNESS) for x in notices]
    labels: set[str] = set()
    if tagged:
        for match in _EXPRESSION.finditer(raw):
            score, own = evaluate(match[1].decode("utf-8", "replace"))
            if score is not None:
                scores.append(score)
                labels |= own
    return len(words), notices, sorted(labels), min(scores, default=0.0)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices and tags of every whole text, one row per input row.

    Returns ``doc_id``, ``n_words``, ``notices`` (phrase, label, word number where it starts), ``tag_labels`` (from
    licence expressions) and ``score``: openness of the strictest terms found, 0 if there are none. A NULL or
    empty text has no words and no notices; a NULL id stays NULL; other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, notices, labels, scores = zip(*(scan_text(text) for text in batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(notices, NOTICES),
                 pa.array(labels, pa.list_(pa.string())), pa.array(scores, pa.float64())],
                names=["doc_id", "n_words", "notices", "tag_labels", "score"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(with_rows(scan), "doc_id bigint, n_words bigint, "
                        "notices array<struct<phrase:string,label:string,word:bigint>>, tag_labels array<string>, "
                        "score double"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many standard licence notices it has, where they lie, and all licence labels.

    ``base_labels`` come from the standard notices alone, ``labels`` also from further notices and licence tags.
    """
    standard = F.filter("notices", lambda x: x["phrase"].isin(*STANDARD_NOTICES))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places = F.transform("standard", lambda x: x["word"])
    return (scan_licenses(read_table(spark, root, "documents")).withColumn("standard", standard)
            .select("doc_id", "n_words", F.size("standard").cast("long").alias("n_base"),
                    F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                    joined(F.transform("standard", lambda x: x["label"])).alias("base_labels"),
                    joined(F.concat(F.transform("notices", lambda x: x["label"]), "tag_labels")).alias("labels"),
                    "score"))
