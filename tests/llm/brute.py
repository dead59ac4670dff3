"""Plain versions of the corpus operators, for small tables: every pair, every window, every match, one by one."""

from __future__ import annotations

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    own = words((text or "").translate(LOWER))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def components(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every document."""
    sets, root, holders = {i: shingles(t) for i, t in docs}, {i: i for i, _ in docs}, {}
    for i, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(i)

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j, shared in Counter(j for s in own for j in holders[s] if j < i).items():
            if 100 * shared >= 75 * (len(own) + len(sets[j]) - shared):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(own), find(i)) for i, own in sets.items()}


def without_repeats(docs: list[tuple[int, str | None]], window: int = 20) -> dict[int, tuple[int, int, str]]:
    """Words, removed words and what is left of every document, by the windows that start earlier."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        own, gone = words(text), set()
        for at in range(len(own) - window + 1):
            key = tuple(own[at : at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        out[i] = len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)
    return out


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal(text: str | None) -> list[tuple[str, int, int]]:
    """Known formats of personal data, by kind and place."""
    digits = lambda hit: re.sub("[^0-9]", "", hit)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(p) <= 255 for p in hit.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 13 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 9 <= len(digits(hit)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, keep) in kinds.items() for m in re.finditer(pattern, text or "") if keep(m[0])]


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Known formats of secrets, by place and kind."""
    assign = r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (assign, lambda m: len(m[2]) >= 6), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    found = [(m.start(), at, kind, m.end()) for at, (kind, (pattern, keep)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if keep(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def leaks(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], share: float = 0.75) -> set[tuple[int, int, int, int]]:
    """Document, item, shingles of the item and how many of them the document holds."""
    tests, out = {i: shingles(t) for i, t in items}, set()
    for doc, text in docs:
        own = shingles(text)
        out |= {(doc, i, len(t), len(t & own)) for i, t in tests.items() if t and len(t & own) >= share * len(t)}
    return out


def divergences(rows: list[tuple]) -> set[tuple]:
    """The divergence report over rows of text, language and source, from the definition."""
    counts, holders, groups = {}, {}, {}
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.setdefault(lang, set()).add(source)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        for term in terms:
            counts[lang, source, term] = counts.get((lang, source, term), 0) + 1
        for term in set(terms):
            holders[lang, term] = holders.get((lang, term), 0) + 1
    out = set()
    for lang, sources in groups.items():
        kept = [t for (own, t), n in holders.items() if own == lang and n >= 3]

        def share(of):
            n = {t: sum(counts.get((lang, s, t), 0) for s in of) for t in kept}
            return n, {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}

        whole = share(sources)[1]
        each = {s: share([s]) for s in sources}
        for source, (n, p) in each.items():
            far = lambda q: sum((p[t] - q[t]) ** 2 // q[t] for t in kept)
            pairs = [(-far(each[s][1]), s.encode(), s) for s in sources if s != source]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if n[t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def alignments(texts: list[str | None], encode_a, bytes_a, encode_b, bytes_b) -> list[tuple]:
    """Per text the numbers and groups of its alignment, token by token."""
    linked, cut = [], []
    for text in texts:
        raw = f" {text}".encode()
        a, b = (encode_a(f" {text}"), encode_b(text)) if text else ([], [])
        if b"".join(map(bytes_a, a)) != raw or b"".join(map(bytes_b, b)) != raw:
            a, b = [], []
        spans = []
        for ids, of in ((a, bytes_a), (b, bytes_b)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(of(i)), i))
                at = own[-1][1]
            spans.append(own)
        links, j = [], 0
        for start, end, i in spans[0]:
            while j < len(b) and spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(b) and spans[1][k][0] < end:
                links.append((i, spans[1][k][2]))
                k += 1
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups, at = [], [0, 0]
        for high in ends:
            sides = []
            for k, own in enumerate(spans):
                low = at[k]
                while at[k] < len(own) and own[at[k]][0] < high:
                    at[k] += 1
                sides.append(",".join(str(i) for _, _, i in own[low : at[k]]))
            groups.append("|".join(sides))
        linked.append(links)
        cut.append((len(a), len(b), groups))
    counts = Counter(pair for links in linked for pair in set(links))
    highest: dict = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    return [(*sizes, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
            for links, (*sizes, groups) in zip(linked, cut)]
