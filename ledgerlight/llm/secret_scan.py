"""Find secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Everything is Spark SQL, so texts never leave the JVM. Spans are offsets in
code points, with an exclusive end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretKind:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters (0: the whole match)."""

    name: str
    pattern: str
    group: int
    least: int


ASSIGNED = SecretKind(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    2,
    6,
)
ACCESS_KEY = SecretKind("access", r"AKIA[A-Z0-9]+", 0, 20)
#: A maximal run has the length asked for, or no match starts in it.
HEX_KEY = SecretKind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24)
KINDS = (ASSIGNED, ACCESS_KEY, HEX_KEY)

#: Entropy rule: windows of this many characters over runs at least as long.
WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
#: Stretches of a run, or whole runs, of hexadecimal digits in one case, with a digit and a letter at least.
HEX_STRETCH = "|".join(
    rf"(?<![0-9{x}])(?=[0-9]*[{x}])(?=[{x}]*[0-9])[0-9{x}]{{{WINDOW},}}" for x in ("a-f", "A-F")
)
#: Bits a character from which a window counts as random: in a stretch of hexadecimal digits, and elsewhere.
HEX_BITS, MIXED_BITS = 3.0, 3.7
#: Runs that look random but are none: no digit or no letter, UUIDs, dates with times, paths and names of several words.
ALLOWED = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-].*$",
    r"^/?([A-Za-z]{2,}|[0-9]{1,8})([/_=-]+([A-Za-z]{2,}|[0-9]{1,8}))+/?$",
)

SPAN = "struct<start:int,ord:int,end:int,kind:string>"


def _spans(text: str, kind: str, order: int, pattern: str, group: int, least: int) -> str:
    """SQL for the spans of the matches: their lengths, added up with those of the pieces between them, give offsets."""
    p = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"""
        if({text} rlike {p},
           aggregate(
             arrays_zip(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0),
                        regexp_extract_all({text}, {p}, {group})),
             named_struct('at', 0, 'spans', cast(array() as array<{SPAN}>)),
             (a, x) -> named_struct(
               'at', a.at + length(x.`0`) + coalesce(length(x.`1`), 0),
               'spans', if(coalesce(length(x.`2`), 0) >= {least},
                 concat(a.spans, array(cast(named_struct('start', a.at + length(x.`0`), 'ord', {order},
                   'end', a.at + length(x.`0`) + length(x.`1`), 'kind', '{kind}') as {SPAN}))),
                 a.spans)),
             a -> a.spans),
           cast(array() as array<{SPAN}>))"""


def _entropy_run(run: str, bits: float) -> str:
    """SQL for the first and last place of a window with ``bits`` a character in ``run``, as struct<lo, hi>, null if there is none.

    ``counts`` holds how often each character stands in the window and ``sum``
    is the sum of n * log2(n) over them. A step forward changes both by the
    character that enters and the one that leaves; the window's entropy is
    log2(WINDOW) - sum / WINDOW.
    """
    gain = lambda n: f"({n} * log2(greatest({n}, 1)))"
    came = f"instr('{ALPHABET}', substr({run}, i, 1))"
    left = f"if(i > {WINDOW}, instr('{ALPHABET}', substr({run}, i - {WINDOW}, 1)), 0)"
    return f"""
        aggregate(
          sequence(1, length({run})),
          named_struct('counts', array_repeat(0, {len(ALPHABET)}), 'sum', 0D, 'lo', cast(null as int), 'hi', cast(null as int)),
          (a, i) -> transform(array(named_struct('came', {came}, 'left', {left})), c ->
            transform(array(named_struct(
              'n', a.counts[c.came - 1],
              'm', if(c.left = 0, 0, a.counts[greatest(c.left, 1) - 1] + if(c.left = c.came, 1, 0)))), k ->
            transform(array(a.sum + {gain("(k.n + 1)")} - {gain("k.n")}
                + if(c.left = 0, 0D, {gain("(k.m - 1)")} - {gain("k.m")})), s ->
              named_struct(
                'counts', transform(a.counts, (n, j) -> n + if(j = c.came - 1, 1, 0) - if(j = c.left - 1, 1, 0)),
                'sum', s,
                'lo', if(a.lo is null and i >= {WINDOW} and log2({WINDOW}) - s / {WINDOW} >= {bits}D, i - {WINDOW}, a.lo),
                'hi', if(i >= {WINDOW} and log2({WINDOW}) - s / {WINDOW} >= {bits}D, i, a.hi)
              ))[0])[0])[0],
          a -> if(a.lo is null, null, named_struct('lo', a.lo, 'hi', a.hi)))"""


def _random_part(run: str) -> str:
    """SQL for the part of ``run`` from its first to its last random-looking window, as struct<lo, hi>, null if there is none.

    A stretch of hexadecimal digits belongs to it whole if a window in it looks
    random for such digits, or if one that reaches into it does for any letters.
    """
    stretches = _spans(run, "hex", 0, HEX_STRETCH, 0, WINDOW)
    digits = f"substr({run}, h.start + 1, h.end - h.start)"
    return f"""
        transform(array({_entropy_run(run, MIXED_BITS)}), w ->
          transform(array(filter({stretches}, h -> coalesce(w.lo < h.end and h.start < w.hi, false) or {_entropy_run(digits, HEX_BITS)} is not null)), hs ->
            if(w is null and size(hs) = 0, null, named_struct(
              'lo', least(w.lo, array_min(hs.start)), 'hi', greatest(w.hi, array_max(hs.end)))))[0])[0]"""


def secret_spans(text: Column | str = "text", kinds: tuple[SecretKind, ...] = KINDS) -> dict[str, Column]:
    """Two columns: ``base_spans`` by pattern and ``entropy_spans``.

    Both are arrays of struct<start, ord, end, kind>, ordered by start, then by
    the order of ``kinds``. Entropy spans reach from the first to the last
    random-looking window of a run, with the whole of a hexadecimal key, and
    leave out runs on the allow list. Null and empty texts have empty arrays.
    """
    t = f"coalesce(`{text}`, '')"
    base = "array_sort(concat(" + ",".join(_spans(t, k.name, n, k.pattern, k.group, k.least) for n, k in enumerate(kinds)) + "))"
    runs = _spans(t, "entropy", len(kinds), CANDIDATE, 0, WINDOW)
    allowed = " or ".join("r.run rlike '" + p.replace("\\", "\\\\") + "'" for p in ALLOWED)
    found = f"""
        transform(filter(transform(filter(transform({runs}, s -> named_struct('s', s, 'run', substr({t}, s.start + 1, s.end - s.start))),
            r -> not ({allowed})),
          r -> named_struct('s', r.s, 'w', {_random_part("r.run")})), r -> r.w is not null),
          r -> cast(named_struct('start', r.s.start + r.w.lo, 'ord', r.s.ord, 'end', r.s.start + r.w.hi, 'kind', r.s.kind) as {SPAN}))"""
    return {"base_spans": F.expr(base), "entropy_spans": F.expr(found)}


def find_secrets(docs: DataFrame, text: str = "text", kinds: tuple[SecretKind, ...] = KINDS) -> DataFrame:
    """Add ``base_spans`` and ``entropy_spans`` to every row (see ``secret_spans``); columns of these names are replaced.

    Entropy spans inside a base span are left out, as they add nothing.
    """
    fresh = "filter(entropy_spans, e -> not exists(base_spans, b -> b.start <= e.start and e.end <= b.end))"
    return docs.withColumns(secret_spans(text, kinds)).withColumn("entropy_spans", F.expr(fresh))


def spans_text(*spans: str) -> Column:
    """Spans as kind:start:end, by start, then by order of kinds, joined by commas."""
    parts = f"transform(array_sort(concat({', '.join(spans)})), s -> concat(s.kind, ':', s.start, ':', s.end))"
    return F.expr(f"array_join({parts}, ',')")


def redact(docs: DataFrame, text: str = "text", mark: str = "[redacted]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``, overlapping spans by one. Other texts stay as they are."""
    found = find_secrets(docs, text)
    kept = f"""
        aggregate(array_sort(concat(base_spans, entropy_spans)), named_struct('at', 0, 'out', ''),
          (a, s) -> if(s.end <= a.at, a, named_struct('at', s.end, 'out', if(s.start < a.at, a.out,
             concat(a.out, substr(`{text}`, a.at + 1, s.start - a.at), '{mark}')))),
          a -> concat(a.out, substr(`{text}`, a.at + 1)))"""
    hit = F.size("base_spans") + F.size("entropy_spans") > 0
    return found.withColumn(text, F.when(hit, F.expr(kept)).otherwise(F.col(text))).select(*docs.columns)
