"""Statistical tests for whether a string was drawn at random from its encoding's alphabet."""

import math
import string

import numpy as np

_BASE62 = string.ascii_uppercase + string.ascii_lowercase + string.digits

# Alphabets used to encode keys, smallest first, with characters ordered by symbol value.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "letters": string.ascii_lowercase,
    "upper_letters": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "mixed_letters": string.ascii_uppercase + string.ascii_lowercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that contains every character of ``token``, or None."""
    chars = set(token)
    return next(
        (name for name, alphabet in ENCODINGS.items() if chars.issubset(alphabet)), None
    )


def symbol_values(text: str, encoding: str) -> np.ndarray:
    """Map the characters of ``text`` to symbol values, dropping any outside the encoding."""
    alphabet = ENCODINGS[encoding].encode()
    lookup = np.full(256, -1, np.int8)
    lookup[list(alphabet)] = range(len(alphabet))
    values = lookup[np.frombuffer(text.encode(), np.uint8)]
    return values[values >= 0]


def regularity(values: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Compute a test statistic for each row of symbol values; higher means less random.

    The statistic is the sum of three squared z-scores, so for random rows of any length it is
    approximately chi-squared with at most three degrees of freedom. A low run count accompanies
    high serial correlation, so only the serial correlation not explained by the runs is included.
    """
    runs_z = runs_score(values, alphabet_size)
    serial_z = serial_score(values, alphabet_size)
    correlation = -0.75 * alphabet_size**2 / (alphabet_size**2 - 1)
    squared_residual = (serial_z - correlation * runs_z) ** 2 / (1 - correlation**2)
    return uniformity_score(values, alphabet_size) ** 2 + runs_z**2 + squared_residual


def uniformity_score(values: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the chi-squared of the symbol counts as a z-score (Wilson-Hilferty), floored at 0."""
    num_rows, length = values.shape
    bin_indices = (np.arange(num_rows)[:, None] * alphabet_size + values).ravel()
    counts = (
        np.bincount(bin_indices, minlength=num_rows * alphabet_size)
        .reshape(num_rows, alphabet_size)
        .astype(float)
    )
    chi_squared = (counts**2).sum(axis=1) * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return np.maximum(
        np.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance, 0
    ) / math.sqrt(variance)


def runs_score(values: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the z-score of the number of runs in the lower and upper halves of the alphabet."""
    num_pairs = values.shape[1] - 1
    transitions = np.diff(values >= alphabet_size // 2, axis=1).sum(axis=1)
    return (2 * transitions - num_pairs) / math.sqrt(num_pairs)


def serial_score(values: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the z-score of the lag-1 serial correlation."""
    standardised = (values - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return (standardised[:, 1:] * standardised[:, :-1]).sum(axis=1) / math.sqrt(
        values.shape[1] - 1
    )
