"""Small synthetic corpora covering edge cases, and helpers for comparing results."""

import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from caseload.frames import create_literal_df

DOCUMENTS_SCHEMA = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "row_key",
    "count",
    "group",
    "key",
    "salt",
    "n_tokens",
    "n_words",
    "kept",
    "size",
    "a.b",
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, with extra columns to test name collisions."""
    docs = create_literal_df(
        spark, DOCUMENTS_SCHEMA, [(*row, "en", "web")[:4] for row in rows]
    ).repartition(partitions)
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_multiset(df, *columns):
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def collect_in_corpus_order(docs):
    """Collect IDs and texts in the order that determines which duplicate comes first."""
    return (
        docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("doc_id", "text"))
        .select("doc_id", "text")
        .collect()
    )


class TextGenerator(Random):
    """Generates sentences and lines of synthetic words with a skewed frequency distribution."""

    SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti é ñu".split()

    def __init__(self, seed=0, vocabulary=3000):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(self.SYLLABLES, k=self.randint(1, 4)))
            for _ in range(vocabulary)
        ]
        self.weights = [1 / (rank + 3) for rank in range(vocabulary)]

    def words(self, n_words):
        return self.choices(self.vocabulary, self.weights, k=n_words)

    def text(self, n_words):
        parts, is_sentence_start = [], True
        for word in self.words(n_words):
            separator = self.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1])[0]
            parts.append((word.capitalize() if is_sentence_start else word) + separator)
            is_sentence_start = "." in separator
        return "".join(parts).rstrip()

    def edited(self, text, n_edits):
        """Return ``text`` with ``n_edits`` random word substitutions."""
        parts = text.split(" ")
        for _ in range(n_edits):
            parts[self.randrange(len(parts))] = f"x{self.randrange(10**6)}"
        return " ".join(parts)


def make_edge_case_rows(seed=0):
    """Build rows with null, blank, very long and repetitive texts, exact and near duplicates, shared passages, and null and duplicate IDs."""
    generator = TextGenerator(seed)
    base_texts = [generator.text(generator.randint(1, 200)) for _ in range(40)]
    passage = generator.text(60)
    line = generator.text(12)
    texts = [
        *base_texts,
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "One two",
            "one  TWO",
            "a\x00b c d \U0001f600 É é",
        ),
        *[base_texts[3]] * 5,
        *(
            generator.edited(base_texts[index % 4], 1 + index % 3)
            for index in range(16)
        ),
        *(f"{generator.text(15)} {passage}\n{generator.text(15)}" for _ in range(12)),
        *(
            f"{generator.text(9)} {line} {generator.choice(base_texts[:6])[:150]}"
            for _ in range(25)
        ),
        *(
            "spam " * 300,
            "a" * 700,
            "x y z " * 90,
            f"{line}\n" * 9,
            "w" * 5000 + " end",
        ),
        generator.text(30_000) + " " + passage,
    ]
    generator.shuffle(texts)
    rows = [(7 * index - 50, text) for index, text in enumerate(texts)]
    null_id_rows = [
        (None, text) for text in (base_texts[11], *[generator.text(80)] * 2, None)
    ]
    return [*rows, rows[5], rows[5], (rows[8][0], base_texts[9]), *null_id_rows]
