"""License scan: phrases and identifier tags of licences in documents.

One Aho-Corasick automaton finds licence phrases among a document's normalised words, another one
finds identifier tags in its text. Tags of the form ``SPDX-License-Identifier: MIT OR (Apache-2.0 WITH LLVM-exception)`` carry a licence
expression, which a shunting-yard parser turns into postfix order and evaluates.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripscope.llm.common import WORD_BYTES, per_batch, read_documents

# Phrase of words to label. Each place where one stands counts.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices, whose labels are reported beside those above.
NOTICE_PHRASES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "permission is hereby granted free of charge": "mit-notice",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "creative commons": "creative-commons",
    "public domain": "public-domain",
    "all rights reserved": "proprietary",
}
# How freely text under a licence may be used, from 0 to 1, by the start of its identifier.
PERMISSIONS = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0,
    "apache": 1.0, "cc-by-nc": 0.2, "cc-by-sa": 0.7, "cc-by": 0.9, "creative-commons": 0.5, "mpl": 0.7,
    "lgpl": 0.6, "agpl": 0.3, "gpl": 0.4, "proprietary": 0.0,
}
UNKNOWN_PERMISSION = 0.5

# What follows such a tag, up to the end of the line, is a licence expression.
TAGS = ("SPDX-License-Identifier:",)
EXPRESSION_TOKEN = re.compile(r"[()\r\n]|[A-Za-z0-9][A-Za-z0-9.+-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def permission(label: str) -> float:
    """How freely text under one licence may be used; the longest matching name decides."""
    names = [name for name in PERMISSIONS if label.startswith(name)]
    return PERMISSIONS[max(names, key=len)] if names else UNKNOWN_PERMISSION


def postfix(text: str, start: int = 0) -> list[str]:
    """The licence expression at ``start`` in postfix order; it ends where it stops making sense."""
    output, waiting, operand_next = [], [], True
    for token in EXPRESSION_TOKEN.finditer(text, start):
        word = token[0].lower()
        if word == "(" and operand_next:
            waiting.append(word)
        elif word == ")" and not operand_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif word in PRECEDENCE and not operand_next:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word not in PRECEDENCE and word not in "()\r\n" and operand_next:
            output.append(word)
            operand_next = False
        else:
            break
    while operand_next and waiting:
        # Brackets that nothing follows go, and then the operator before them.
        operand_next = waiting.pop() == "("
    return output + [operator for operator in reversed(waiting) if operator != "("]


def evaluate(text: str, start: int = 0) -> tuple[set[str], float]:
    """Identifiers in the licence expression at ``start``, and how freely text under it may be used.

    Under ``or`` the freer side applies and under ``and`` the stricter one. An exception
    after ``with`` changes neither the licence's name nor its freedom.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix(text, start):
        if token in PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(left)
            else:
                choose = max if token == "or" else min
                stack.append((left[0] | right[0], choose(left[1], right[1])))
        else:
            stack.append(({token}, permission(token)))
    return stack[0] if stack else (set(), UNKNOWN_PERMISSION)


def phrase_automaton() -> ahocorasick.Automaton:
    """Finds phrases as whole words in text whose words are set between single blanks."""
    automaton = ahocorasick.Automaton()
    for phrases, is_base in ((BASE_PHRASES, True), (NOTICE_PHRASES, False)):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (label, is_base, len(phrase) + 1))
    automaton.make_automaton()
    return automaton


def tag_automaton() -> ahocorasick.Automaton:
    """Finds the tags before licence expressions in text in lower case."""
    automaton = ahocorasick.Automaton()
    for tag in TAGS:
        automaton.add_word(tag.lower(), tag)
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton, tags: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    text = text or ""
    data = text.encode()
    words = data.translate(WORD_BYTES).split()
    # Latin-1 gives every byte one character, so that offsets in both forms agree.
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    base_starts, base, others, scores = [], set(), set(), []
    for end, (label, is_base, length) in automaton.iter(line):
        (base if is_base else others).add(label)
        if is_base:
            base_starts.append(end - length)
        scores.append(permission(label))
    plain = data.decode("latin-1")
    for end, _ in tags.iter(data.lower().decode("latin-1")):
        names, free = evaluate(plain, end + 1)
        others |= names
        scores += [free] if names else []
    places = (line.count(" ", 0, min(base_starts)), line.count(" ", 0, max(base_starts))) if base_starts else (None, None)
    return (
        len(words), len(base_starts), *places, ",".join(sorted(base)), ",".join(sorted(base | others)),
        min(scores, default=UNKNOWN_PERMISSION),
    )


SCAN_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT, "
    "base_labels STRING, labels STRING, score DOUBLE"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of each document, one row per row of ``docs`` (``doc_id``, ``text``).

    ``score`` says how freely the text may be used: that of its strictest notice, or 0.5
    where none is known. NULL and empty texts have no words and no labels. Repeated rows are
    scanned each; an empty table gives no rows.
    """
    automata = phrase_automaton(), tag_automaton()
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [scan_text(text.as_py(), *automata) for text in batch["text"]]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
        names = [field.split()[0] for field in SCAN_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], names=names)

    return per_batch(docs.select("doc_id", "text"), run, SCAN_SCHEMA)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document of a corpus."""
    return scan_licenses(read_documents(spark, folder))
