"""Plain definitions of what the text operators compute, written for clarity and not for speed."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def sha(parts: list[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def line_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def benchmark_hits(text: str | None, items: list[tuple[object, str | None]]) -> tuple[int, int, int, str]:
    """n_words, n_hit, n_items, items_sha256."""
    words = BENCHMARK_WORD.findall((text or "").translate(UPPER))
    hits, found = set(), set()
    for item, item_text in items:
        own = BENCHMARK_WORD.findall((item_text or "").translate(UPPER))
        length = min(10, len(own))
        windows = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)} if own else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in windows:
                hits.update(range(i, i + length))
                found.add(str(item))
    return len(words), len(hits), len(found), sha(sorted(found))


def known_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Start, rank and ``kind:start:end`` of each span of a known shape, in order."""
    text = text or ""
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(pattern, text, re.I | re.A) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(s, k, f"{('assign', 'access', 'hex')[k]}:{s}:{e}") for s, k, e in sorted(spans)]


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def known_personal_data(text: str | None) -> list[tuple[int, int, str]]:
    """Start, rank and ``kind:start:end`` of each span of a known kind, in order."""
    text, spans = text or "", []
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    spans += [(m.start(), 0, m.end()) for m in re.finditer(email, text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return [(s, k, f"{('email', 'ip', 'card', 'phone')[k]}:{s}:{e}") for s, k, e in sorted(spans)]


def shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(UPPER))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def near_duplicate_groups(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    """Smallest id reachable from each id by links of similarity 0.8 or more."""
    sets = [(doc, shingles(text)) for doc, text in rows]
    parent = {doc: doc for doc, _ in rows}

    def find(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    holders: dict[tuple[str, ...], list[int]] = {}
    for i, (_, own) in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    for i, (doc, own) in enumerate(sets):
        common = Counter(j for shingle in own for j in holders[shingle] if j < i)
        for j, shared in common.items():
            if 100 * shared >= 80 * (len(own) + len(sets[j][1]) - shared):
                a, b = sorted((find(doc), find(sets[j][0])))
                parent[b] = a
    return {doc: find(doc) for doc, _ in rows}
