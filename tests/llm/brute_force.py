"""Plain Python reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter

import xxhash
from tokenizers import Tokenizer

from patronlens.llm.tokenizing import resolve_tokenizer_path


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def word_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_repeated_positions(words, width):
    counts = Counter(word_ngrams(words, width))
    return {
        start + i
        for start, ngram in enumerate(word_ngrams(words, width))
        if counts[ngram] > 1
        for i in range(width)
    }


def longest_repeat_length(words):
    return next(
        width
        for width in range(len(words) + 1)
        if not find_repeated_positions(words, width + 1)
    )


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    component_ids = {}
    for root in sorted(nodes):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return component_ids


def personal_data(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        doubled = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(number // 10 + number % 10 for number in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def secrets(text):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
