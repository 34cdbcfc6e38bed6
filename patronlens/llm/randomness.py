"""Statistical tests of whether a string was sampled uniformly at random from its encoding's alphabet."""

import re
import string
from dataclasses import dataclass

import numpy as np

# Fewer than 1 in 500 random strings exceed this deviation.
MAX_DEVIATION = 24.0


@dataclass(frozen=True)
class TokenEncoding:
    """An encoding with its ``alphabet`` in code point order and the ``evidence`` regexes a token must match."""

    name: str
    alphabet: str
    evidence: tuple[str, ...]

    def symbols(self, text: str) -> np.ndarray:
        """Map characters to alphabet indices, dropping unknown ones. Single-case alphabets are case-insensitive."""
        raw = text.encode().lower() if self.alphabet.islower() else text.encode()
        valid = self.alphabet.encode()
        invalid = bytes(range(256)).translate(None, valid)
        return np.frombuffer(
            raw.translate(bytes.maketrans(valid, bytes(range(len(valid)))), invalid),
            np.uint8,
        )

    def classes(self) -> np.ndarray:
        """Return each symbol's character class id: vowel or consonant in each case, or non-letter."""
        class_codes = [
            char.isalpha() + 2 * char.isupper() + 4 * (char.lower() in "aeiou")
            for char in self.alphabet
        ]
        return np.unique(class_codes, return_inverse=True)[1]

    def spell(self, prose: str) -> np.ndarray:
        """Convert prose to the symbols of a non-secret token: hex-encoded bytes for hex, otherwise PascalCase."""
        return self.symbols(
            prose.encode().hex() if self.name == "hex" else prose.title()
        )


_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ONE_CASE = ("[0-9]", "[A-Za-z]", r"\A(?:[^a-z]*|[^A-Z]*)\Z")
_BOTH_CASES = ("[a-z]", ".[A-Z]")
# Ordered by alphabet size, smallest first.
ENCODINGS = (
    TokenEncoding("hex", string.digits + "abcdef", _ONE_CASE),
    TokenEncoding("base32", "234567" + string.ascii_lowercase, _ONE_CASE),
    TokenEncoding("base36", string.digits + string.ascii_lowercase, _ONE_CASE),
    TokenEncoding("base62", _ALPHANUMERIC, _BOTH_CASES),
    TokenEncoding("base64", "+/" + _ALPHANUMERIC, _BOTH_CASES),
    TokenEncoding("base64url", "".join(sorted("-_" + _ALPHANUMERIC)), _BOTH_CASES),
)


def infer_encoding(token: str) -> TokenEncoding | None:
    """Return the matching encoding with the smallest alphabet, or None (e.g. for a plain word or number)."""
    characters = set(token.lower())
    for encoding in ENCODINGS:
        if characters.issubset(encoding.alphabet) and all(
            re.search(pattern, token) for pattern in encoding.evidence
        ):
            return encoding
    return None


def deviations(symbols: np.ndarray, encoding: TokenEncoding) -> np.ndarray:
    """Sum the squared z-scores of all tests for each row of symbols. A random row scores about 4.

    Uniformity is tested both per symbol and per character class, since per-symbol counts are sparse in short strings.
    """
    symbols, size = symbols.astype(np.int64), len(encoding.alphabet)
    uniformity = (
        uniformity_score(symbols, symbol_to_bin)
        for symbol_to_bin in (np.arange(size), encoding.classes())
    )
    return sum(
        score**2
        for score in (
            *uniformity,
            runs_score(symbols, size),
            serial_score(symbols, size),
        )
    )


def uniformity_score(symbols: np.ndarray, symbol_to_bin: np.ndarray) -> np.ndarray:
    """Return Pearson's chi-squared of the bin counts as a z-score, using the Wilson-Hilferty transformation."""
    (n_rows, length), n_bins, alphabet_size = (
        symbols.shape,
        symbol_to_bin.max() + 1,
        len(symbol_to_bin),
    )
    expected = np.bincount(symbol_to_bin) * length / alphabet_size
    bins = symbol_to_bin[symbols] + n_bins * np.arange(n_rows)[:, None]
    observed = np.bincount(bins.ravel(), minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )
    chi_squared = ((observed - expected) ** 2 / expected).sum(axis=1)
    dof = n_bins - 1
    variance = 2 / (9 * dof)
    return (np.cbrt(chi_squared / dof) - (1 - variance)) / np.sqrt(variance)


def runs_score(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the runs test z-score over the alphabet's two halves. A random symbol starts a run half the time."""
    in_upper_half = 2 * symbols >= alphabet_size
    n_pairs = symbols.shape[1] - 1
    return (
        2 * (in_upper_half[:, 1:] != in_upper_half[:, :-1]).sum(axis=1) - n_pairs
    ) / np.sqrt(n_pairs)


def serial_score(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the lag-1 serial correlation z-score, using the mean and variance of the full alphabet."""
    standardized = (symbols - (alphabet_size - 1) / 2) / np.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return (standardized[:, 1:] * standardized[:, :-1]).sum(axis=1) / np.sqrt(
        symbols.shape[1] - 1
    )
