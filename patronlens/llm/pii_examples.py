"""Generate training data for an unlabeled corpus by injecting synthetic PII into excerpts of its text.

Hand-labeled documents can be passed to ``pii.train_tagger`` instead of, or in addition to, these examples.
"""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from patronlens.llm.frames import doc_text
from patronlens.llm.pii_rules import KINDS, RULES
from patronlens.llm.samples import bounded_sample
from patronlens.llm.spans import SPANS_SCHEMA, Span, filter_non_overlapping
from patronlens.runtime.small_tables import create_local_dataframe

# Template placeholders: "#" is a digit, "%" a number up to 255, "&" a hexadecimal digit and "~" a word.
PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.com",
        "~_~#@~.co.uk",
        "~ @ ~.com",
        "~ [at] ~ [dot] com",
        "~.~[at]~[dot]net",
        "~ (at) ~ (dot) org",
        "~(at)~.de",
        "~ [at] ~.com",
        "~ at ~ dot com",
        "~é~@~.net",
        "~é.~@~.com",
        "~'~@~.org",
    ),
    "ip": (
        "%.%.%.%",
        "###.###.###.###",
        "%[.]%[.]%[.]%",
        "2&&&:&&&&:&&&:&&&&:&&&&:&&:&&&&:&&&&",
        "2&&&:&&&::&&&&:&&&:&&&&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
    ),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
        "####-######-#####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+#-###-###-####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "(###) #### ####",
        "####/#######",
    ),
}
# Formats that look like PII but are not.
HARD_NEGATIVE_TEMPLATES = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "####-##-## ##:##:##",
    "##:##",
    "####",
    "####-####",
    "(####)",
    "#",
    "##",
    "###",
    "#####",
    "########",
    "#.#.#",
    "v#.##.#",
    "#.#####",
    "##.######, -##.######",
    "$#,###.##",
    "###,###,###",
    "# ### ###",
    "## ## ## ##",
    "###-#-##-######-#",
    "###-###",
    "+##",
    "[#]",
    "&&&&&&&",
    "&" * 40,
    f'~ = "{"&" * 32}"',
    "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    "@~",
    "~.com",
    "www.~.org/~",
    "~.~",
    "~::~",
    "at",
    "at ~.",
    "dot",
    "(~)",
)
# (prefix, suffix) pairs that surround a value, weighted toward spaces.
CONTEXT_AFFIXES = (
    *[(" ", " ")] * 6,
    (" ", ". "),
    (" ", ", "),
    (": ", "\n"),
    ("\n", " "),
    (" (", ") "),
    (' "', '" '),
    (" ", "!! "),
)

MAX_EXCERPTS = 2000
N_EXAMPLES = 6000

_EXCERPT_CHARS = 160


def generate_synthetic_examples(
    docs: DataFrame,
    max_excerpts: int = MAX_EXCERPTS,
    n_examples: int = N_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ``spans`` from excerpts of at most ``max_excerpts`` documents.

    Documents and excerpt offsets are sampled by text hash, so a corpus yields the same examples regardless of
    its storage layout. Rule matches already present in an excerpt are labeled too.
    """
    text_hash = xxhash64(lit(seed), "text")
    start = pmod("draw", greatest(length("text") - _EXCERPT_CHARS, lit(1))) + 1
    hashed = docs.select(doc_text()).withColumn("draw", text_hash)
    excerpts = hashed.select(
        "draw", substring("text", start.cast("int"), _EXCERPT_CHARS).alias("text")
    )
    samples = [
        row.text
        for row in bounded_sample(excerpts, max_excerpts, col("draw")).collect()
    ]
    samples = [text.split(" ") for text in dict.fromkeys(samples) if text] or [["text"]]
    vocab = sorted(
        {
            term
            for words in samples
            for word in words
            for term in re.findall("[a-z]{2,10}", word.lower())
        }
    )
    rng = random.Random(seed)
    rows = [
        _generate_example(rng.choice(samples), vocab or ["name"], rng)
        for _ in range(n_examples)
    ]
    return create_local_dataframe(
        docs.sparkSession, rows, f"text string, spans {SPANS_SCHEMA}"
    )


def _generate_example(
    words: list[str], vocab: list[str], rng: random.Random
) -> tuple[str, list[Span]]:
    """Build a labeled example from short runs of ``words``, each followed by a PII value or a hard negative."""
    generators = {
        "#": lambda: rng.choice("0123456789"),
        "%": lambda: str(rng.randrange(256)),
        "&": lambda: rng.choice("0123456789abcdef"),
        "~": lambda: rng.choice(vocab),
    }
    text, spans = "", []
    for _ in range(3):
        start = rng.randrange(len(words))
        context = " ".join(words[start : start + rng.randint(1, 5)])
        rule_spans = []
        for rule in RULES:
            rule_spans += filter_non_overlapping(rule.find(context), rule_spans)
        spans += [
            span._replace(start=len(text) + span.start, end=len(text) + span.end)
            for span in rule_spans
        ]

        kind = rng.choice([*KINDS, None, None, None])
        template = rng.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES)
        value = "".join(
            generators[char]() if char in generators else char for char in template
        )
        prefix, suffix = rng.choice(CONTEXT_AFFIXES)
        text += context + prefix
        spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
        text += (value.upper() if rng.random() < 0.05 else value) + suffix
    return text, spans
