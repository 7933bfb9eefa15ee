"""Slow, plain versions of the operators, to compare results with."""

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal_data(text):
    """Plain kinds of spans: kind, start, end."""
    def count(match):
        return len(re.sub("[^0-9]", "", match))

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= count(m) <= 15),
    }
    spans = [(m.start(), k, kind, m.end()) for k, (kind, (p, ok)) in enumerate(rules.items()) for m in re.finditer(p, text or "") if ok(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def shingles(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def groups(texts):
    """Smallest id reachable over links of similarity 0.75, for each id of ``texts``."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders, root = {}, {i: i for i in texts}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j, n in Counter(j for x in s for j in holders[x] if j > i).items():
            if 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def counts(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    w, lines, seen = words(text), [], set()
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    repeats = 0
    for line in (text or "").split("\n"):
        if words(line):
            repeats += line in seen
            seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def without_repeated_runs(texts, size=50):
    """Words left of each text, in order of ids, without runs of ``size`` words that a smaller id has."""
    seen, left = set(), {}
    for i in sorted(texts):
        w = words(texts[i])
        runs = [tuple(w[j : j + size]) for j in range(len(w) - size + 1)]
        gone = {j + k for j, run in enumerate(runs) if run in seen for k in range(size)}
        left[i] = [x for j, x in enumerate(w) if j not in gone]
        seen.update(runs)
    return left


def mixed_copies(rows, targets, most=3):
    """How often a mix takes each of ``rows`` (id, source, size, place in the shuffled order)."""
    total, line = Counter(), []
    for _, source, size, _ in rows:
        total[source] += size
    for source in total:
        own, dealt = sorted((r for r in rows if r[1] == source), key=lambda r: r[3]), 0
        for copy in range(most):
            for i, _, size, _ in own:
                dealt += size
                line.append((dealt / targets[source], size, i))
    sent, taken = 0, Counter()
    for finish in sorted({x[0] for x in line}):
        together = [x for x in line if x[0] == finish]
        sent += sum(x[1] for x in together)
        if sent > sum(total.values()):
            break
        taken.update(x[2] for x in together)
    return taken


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_tree(leaves):
    """Root and, for each leaf, its siblings from the bottom up as (on the left, digest)."""
    paths, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in enumerate(places):
            paths[i].append((p % 2 == 1, leaves[p ^ 1] if p ^ 1 < len(leaves) else ""))
            places[i] = p >> 1
        leaves = [sha(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], paths


def fill_in_middle(doc_id, text, seed=1):
    """Units, form, characters of prefix and middle, and the example's text."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    key = sha(f"{seed}:{'' if doc_id is None else doc_id}")
    h = [int(key[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
