"""Personal data: rule-based spans, and identifiers found through the contexts they appear in.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  These seeds teach contexts: the two words before an identifier,
or the word before and the word after it.  Contexts and the identifier-like
tokens that fill them form a graph.  Such a token has a digit or @, or a mark
between letters as in `a.b[at]c`; digit groups side by side are one token.  Spark scores it in
turns: a context is as trustworthy as the share of its fillers known to be
personal, shrunk towards 0 while there are few.  What fills a trusted context counts as known
in the next turn and can make further contexts trusted, until no new one is.
It is reported too, under the kind that the context mostly holds.

Plain words never count as identifiers, and documents of nothing else are not
looked at closely.  Null texts have no spans.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.llm import textbytes
from iocpulse.session import scratch_folder

KINDS = ("email", "ip", "card", "phone")
TRUST, SUPPORT = 0.8, 5
# A digit, an @, or marks between letters.
_CLUE = re.compile(r"[0-9@._\[\](){}\\=~+#](?:(?<=[0-9@])|(?<=[^\W_].)[._\[\](){}\\=~+#]*[^\W_])")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Starting at the first digit of a run finds the same leftmost matches without trying every digit.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_GROUP = re.compile(r"[0-9][0-9()./-]*")
_BETWEEN_GROUPS = re.compile(r"\)?[\x20\t\xa0]+(?:[-–/.][\x20\t\xa0]+)?\(?")
# No card or phone number has more digits; longer runs of groups are taken for rows of numbers.
_MOST_DIGITS = 19
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|"
_SPAN = "struct<start:int,end:int,kind:int>"
_SLOT = "struct<start:int,end:int,kind:int,value:string,contexts:array<string>>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str):
    """Leftmost non-overlapping addresses: each @ with a domain takes all address characters before it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def form_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of everything that has the form of personal data, in code points."""
    spans = [(a, b, 0) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((*m.span(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((*m.span(), 3))
    return sorted(spans)


def slots(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Identifier-like tokens and seeds with their contexts; kind is None for what no rule knows."""
    found, taken = [(a, b, k) for a, b, k in spans], 0
    words = [m.span() for m in _TOKEN.finditer(text)]
    ordered, groups = sorted(spans), []

    def offer():
        pieces = list(groups)
        if len(groups) > 1 and sum(c.isdigit() for a, b in groups for c in text[a:b]) <= _MOST_DIGITS:
            a, b = groups[0][0], groups[-1][1]
            pieces = [(a - (text[a - 1: a] == "(" and ")" in text[a:b]), b)]
        found.extend((a, b, None) for a, b in pieces if b - a >= 5)
        groups.clear()

    for a, b in words:
        while taken < len(ordered) and ordered[taken][1] <= a:
            taken += 1
        if taken < len(ordered) and ordered[taken][0] < b:
            offer()
            continue
        value = text[a:b]
        a += len(value) - len(value.lstrip(_EDGES))
        b -= len(value) - len(value.rstrip(_EDGES))
        value = text[a:b]
        if value in ("", "-", "–", "/"):
            continue
        grouped = _GROUP.fullmatch(value)
        if groups and not (grouped and _BETWEEN_GROUPS.fullmatch(text, groups[-1][1], a)):
            offer()
        if grouped:
            groups.append((a, b))
        elif b - a >= 5 and _CLUE.search(value):
            found.append((a, b, None))
    offer()
    out, starts = [], [a for a, _ in words]
    from bisect import bisect_left, bisect_right

    for a, b, kind in found:
        i, j = bisect_right(starts, a) - 1, bisect_left(starts, b)
        near = lambda k: text[slice(*words[k])].strip(_EDGES).lower()[:40] if 0 <= k < len(words) else ""
        before, earlier, after = near(i - 1), near(i - 2), near(j)
        contexts = [c for c, full in ((f"{earlier} {before} _", earlier and before), (f"{before} _ {after}", before and after)) if full]
        out.append({"start": a, "end": b, "kind": kind, "value": text[a:b], "contexts": contexts})
    return out


def _scan(batches):
    for batch in batches:
        for part in textbytes.slices(batch):
            spans, near = [], []
            for text in part.column("text").to_pylist():
                found = form_spans(text) if text and _CLUE.search(text) else []
                spans.append([dict(zip(("start", "end", "kind"), s)) for s in found])
                near.append(slots(text, found) if text and _CLUE.search(text) else [])
            rest = [part.column("document")] if "document" in part.schema.names else []
            yield pa.RecordBatch.from_arrays(
                [part.column("id"),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))),
                 pa.array(near, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()),
                                                    ("value", pa.string()), ("contexts", pa.list_(pa.string()))]))),
                 *rest], ["id", "spans", "slots", *["document"] * len(rest)])


def trusted_contexts(filled: DataFrame, folder: str, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """(context, kind) of the contexts that mostly hold personal data. `filled` has context, value and kind.

    Each turn writes the contexts that it finds to `folder`; the last one finds no more.
    """
    spark = filled.sparkSession
    pairs = filled.groupBy("context", "value").agg(F.max("kind").alias("kind"))
    known, found, paths = pairs, None, []
    while True:
        good = (known.groupBy("context").agg(F.mode("kind").alias("mostly"), F.count("kind").alias("seeds"), F.count("*").alias("n"))
                .where((F.col("seeds") >= trust * (F.col("n") + 1)) & (F.col("seeds") >= support))
                .select("context", F.col("mostly").alias("kind")))
        if found is not None:
            good = good.join(found, "context", "left_anti")
        paths.append(f"{folder}/trusted-{len(paths)}")
        good.write.parquet(paths[-1])
        found = spark.read.parquet(*paths)
        if not spark.read.parquet(paths[-1]).head(1):
            return found
        # What fills a trusted context is known, by the context's kind, in its other contexts too.
        learned = pairs.join(found.toDF("context", "learned"), "context").groupBy("value").agg(F.min("learned").alias("learned"))
        known = pairs.join(learned, "value", "left").select("context", "value", F.coalesce("kind", "learned").alias("kind"))


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """One row per document: id, `spans` found by form and `learned` found by context (start, end, kind index).

    With `carry`, the struct `document` brings along all columns of the input.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "personal")
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans array<{_SPAN}>, slots array<{_SLOT}>"
    if carry:
        rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.struct("*").alias("document"))
        schema += f", document {rows.schema['document'].dataType.simpleString()}"
    (rows.mapInArrow(_scan, schema)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    filled = (found.where(F.size("slots") > 0).select("row", F.explode("slots").alias("slot"))
              .select("row", "slot.*").withColumn("context", F.explode("contexts")))
    trusted = trusted_contexts(filled, folder)
    learned = (filled.where("kind is null").drop("kind").join(trusted, "context")
               .groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("learned")))
    return (found.drop("slots").join(learned, "row", "left")
            .select(F.col("id").alias(doc_id), "spans", *["document"] * carry,
                    F.coalesce("learned", F.array().cast(f"array<{_SPAN}>")).alias("learned")))


def span_list(spans):
    """Spans as `kind:start:end`, by start and then kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """`text` with its spans (start, end, kind) replaced by their kinds; one that overlaps the last only extends it."""
    pieces, upto = [], 0
    for start, end, kind in sorted(spans):
        if start >= upto:
            pieces += text[upto:start], f"<{KINDS[kind]}>"
        upto = max(upto, end)
    return "".join(pieces) + text[upto:]


def mask_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with every span of personal data replaced by its kind in angle brackets.

    Other columns stay as they are, whatever their names.
    """
    found = find_personal_data(documents, doc_id, text, carry=True).select("document", F.concat("spans", "learned").alias("spans"))
    at = documents.columns.index(text)

    def run(batches):
        for batch in batches:
            for part in textbytes.slices(batch.append_column("text", batch.column("document").field(at))):
                document, spans = part.column("document"), part.column("spans").to_pylist()
                texts = [masked(t.as_py(), [(s["start"], s["end"], s["kind"]) for s in found]) if found else t.as_py()
                         for t, found in zip(part.column("text"), spans)]
                fields = list(document.type)
                columns = document.flatten()
                columns[at] = pa.array(texts, fields[at].type)
                yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(columns, fields=fields)], ["document"])

    return found.mapInArrow(run, found.select("document").schema).select("document.*")
