"""Plain, slow versions of the corpus operators, straight from their definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def simhash(text: str | None) -> int:
    words = SPACED.findall((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [words[i:i + 3] for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fingerprints: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest id reachable over links of at most ``bits`` differing bits, for each id."""
    ids = sorted(fingerprints)
    fps = np.array([fingerprints[i] for i in ids], np.uint64)
    root: dict[int, int] = {}
    for i, doc in enumerate(ids):
        if doc in root:
            continue
        open_, root[doc] = [i], doc
        while open_:
            at = open_.pop()
            for j in np.flatnonzero(np.bitwise_count(fps ^ fps[at]) <= bits):
                if ids[j] not in root:
                    root[ids[j]] = doc
                    open_.append(j)
    return root


def leaks(docs: dict, items: dict, n: int) -> dict:
    """``(n_words, n_hit, item ids)`` of each document."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: word.findall((t or "").translate(LOWER))
    windows: dict[tuple, set] = {}
    for item, text in items.items():
        words = cut(text)
        size = min(n, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    found = {}
    for doc, text in docs.items():
        words, hit, names = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[w]
        found[doc] = (len(words), len(hit), sorted(names))
    return found


def passages(docs: dict[int, str | None], n: int) -> dict:
    """``(n_words, n_removed, digest of the rest)`` of each document."""
    first: dict[tuple, int] = {}
    cut = {d: SPACED.findall(docs[d] or "") for d in sorted(docs)}
    for doc, words in cut.items():
        for i in range(len(words) - n + 1):
            first.setdefault(tuple(words[i:i + n]), doc)
    found = {}
    for doc, words in cut.items():
        gone = {i + j for i in range(len(words) - n + 1) if first[tuple(words[i:i + n])] < doc for j in range(n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        found[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return found


def line_runs(docs: dict[int, str | None], n: int, n_words: int) -> dict:
    """``(n_lines, n_removed, rest)`` of each document."""
    first: dict[tuple, tuple] = {}
    cut = {d: docs[d].split("\n") if docs[d] is not None else [] for d in sorted(docs)}
    windows = lambda lines: [(i, tuple(lines[i:i + m])) for m in range(1, n + 1) for i in range(len(lines) - m + 1)]
    for doc, lines in cut.items():
        for i, run in windows(lines):
            first.setdefault(run, (doc, i))
    found = {}
    for doc, lines in cut.items():
        gone = {i + j for i, run in windows(lines) if first[run] != (doc, i)
                and (len(run) in (n, len(lines)) or len(SPACED.findall("\n".join(run))) >= n_words)
                for j in range(len(run))}
        rest = None if docs[doc] is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        found[doc] = (len(lines), len(gone), rest)
    return found


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def personal(text: str | None) -> list[tuple[int, int, str, int]]:
    """``(start, rank, kind, end)`` of the fixed patterns' matches."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 10 <= len(digits) <= 15):
                continue
            found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def targets(sizes: list[int], weights: list[int], share: float, epochs: float) -> list[float]:
    """Water-filling by bisection on the level."""
    total, low, high = share * sum(sizes), 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        if sum(min(epochs * s, mid * w) for s, w in zip(sizes, weights)) < total:
            low = mid
        else:
            high = mid
    return [min(epochs * s, high * w) for s, w in zip(sizes, weights)]


def sizes(docs: dict) -> Counter:
    return Counter({d: len(SPACED.findall(t or "")) for d, t in docs.items()})
