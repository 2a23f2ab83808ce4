"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of letters and digits, a value assigned to a name
like password, the password in the address of a server, or a private key in its
usual frame. The forest judges its length, its changes between letters and digits, how
many of its letter pairs are common in words, how much of it are dictionary words, the path
of the text and the neighbouring word, so that "password: required" is left alone. The
trained forest is written as a SQL expression, which walks its trees, over each text's own list of
candidates, so scanning needs neither a shuffle nor Python.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VALUE = "[A-Za-z0-9+/_=-]"
#: Names that are given secrets, and names that are given digests and other harmless values.
SECRET_NAMES = "password|passwd|pwd|secret|token|credential|apikey|api_key|api-key|access_key|access-key|private_key|auth|bearer"
HARMLESS_NAMES = "commit|sha|sha1|sha256|md5|hash|digest|checksum|etag|revision|uuid|guid|id|build|version|file|path|image|integrity|color"
#: Words whose letters in a value speak for an identifier or a placeholder.
DICTIONARY = (
    "access account address admin after and api app area array back base before build bucket button byte cache change char check class client cloud code"
    " column command comment commit config content copy count create current data date default delete demo description device document domain dummy email"
    " end error event example fail false field file filter first format from function get group hash head height host http https image import index info"
    " insert int item java json key label last layout length level library line link list local log login main manager map max message meta method min"
    " model module month name new node null number object old open option order output package page panel param parent password path placeholder port"
    " process product profile project property public query read record region release remote report request response result role root row sample"
    " schema score screen secret select server service session set size source spring start state static status string style system table target task"
    " test text time title token total true type update url user util utils value version view web width window word work write year your"
).split()
#: Parts of paths under which secrets are made up, such as tests and examples.
HARMLESS_PATHS = "test|tests|example|examples|sample|samples|doc|docs|mock|mocks|fixture|fixtures|lock|vendor"

#: The most frequent letter pairs of words in western European languages.
LETTER_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur"
    " la qu ue ie ei un da do os ad ci el ta ec ge au ai eu et ni us so lo mo po pe pa pr tr ir di no na mi ca ac ab id il im ol ow ly ss sh wh"
).split()
#: Parts of made-up words.
SYLLABLES = "re qui red un de fi ned ev ery thing op tion al ver lich keit mente ing ly con ment ba ti sa lo per for ma der schen eau tou gar den wel come pro vi des miss".split()

_SPACE = r"(?:\s|\\[nr])*+"
_FRAME = r"(?:[A-Z]+ ){0,3}PRIVATE KEY-----"
#: In this order: a private key with its frame, or what there is of it; an address with a password; a word, then up to five separators, then the
#: candidate, with letters and digits if it has no telling name.
_FOUND = (
    rf"-----BEGIN {_FRAME}(?:{_SPACE}[A-Za-z-]{{4,20}}+: [^\n]*+)*+"
    rf"(?:(?:{_SPACE}[A-Za-z0-9+/=]++)*+{_SPACE}-----END {_FRAME}|(?:{_SPACE}[A-Za-z0-9+/=]{{16,}}+)*+)"
    r"|\b[A-Za-z][A-Za-z0-9+.-]{1,20}+://[^\s/:@\"'<>]*+:[^\s/@\"'<>{}$*]{3,}+@(?=\w)"
    rf"|(?:\b[A-Za-z][A-Za-z_.-]{{0,40}}+[\"')\]]?[\s:=>(\"']{{1,5}}+)?"
    rf"(?<!{_VALUE})(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z]){_VALUE}{{16,}}+"
    rf"|\b(?i:{SECRET_NAMES})[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?[^\s\"',;]{{8,}}+"
)
_SPLIT = r"^(?:([A-Za-z][A-Za-z_.-]*+)([\"')\]]?[\s:=>(\"']+))?(.*)$"
_ADDRESS = r"^[A-Za-z][A-Za-z0-9+.-]*://[^:]*:(.*)@$"
TREES, DEPTH, SEEDS = 20, 6, 8_000
#: Values at least this long that hold a digit are also replaced where they occur without their name.
REPEATED = 12


def _features(name: Column, between: Column, value: Column, path: Column, certain: Column) -> list[Column]:
    """What the forest looks at, as numbers."""
    size = F.length(value).cast("double")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    without = F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), ""))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    whole = lambda words: flag(name.rlike(rf"(?i)(^|[_.-])({words})$"))
    return [
        size,
        count("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"),
        count(rf"(?i)(?={'|'.join(LETTER_PAIRS)})"),
        1 - without / size,
        F.size(F.array_distinct(F.split(value, ""))) / size,
        count("[0-9]"),
        count("[A-Z]"),
        count("[^\\p{L}\\p{N}]"),
        flag(path.rlike(rf"(?i)(^|[/_.-])({HARMLESS_PATHS})([/_.-]|$)")),
        whole(SECRET_NAMES),
        whole(HARMLESS_NAMES),
        flag(between.rlike("[:=]")),
        flag(certain),
    ]


def _parts(found: Column) -> Column:
    """Name and value of what the pattern matched, and the text around the value."""
    key, address = found.startswith("-----BEGIN"), found.rlike(_ADDRESS)
    part = lambda k: F.regexp_extract(found, _SPLIT, k)
    value = F.when(key, found).when(address, F.regexp_extract(found, _ADDRESS, 1)).otherwise(part(3))
    after = F.when(address & ~key, "@").otherwise("")
    return F.struct(
        F.when(key, "private_key").when(address, "password").otherwise(part(1)).alias("name"),
        F.when(key | address, ":").otherwise(part(2)).alias("between"),
        value.alias("value"),
        F.substring(found, F.lit(1), F.length(found) - F.length(value) - F.length(after)).alias("before"),
        after.alias("after"),
        (key | address).alias("certain"),
    )


def _described(matches: Column, path: Column) -> Column:
    """Name, value, surroundings and features of each match of an array."""
    # Each step has its own transform, so that Spark computes a part once, not once for every use.
    kept = ("name", "value", "before", "after")
    features = lambda p: F.array(*_features(p["name"], p["between"], p["value"], path, p["certain"])).alias("features")
    return F.transform(F.transform(matches, _parts), lambda p: F.struct(*[p[k].alias(k) for k in kept], features(p)))


def _finding(found: Column, path: Column) -> Column:
    return _described(F.array(found), path)[0]


def findings(text: Column, path: Column) -> Column:
    """The distinct candidates of a text, as an array; empty for a null text."""
    matches = F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_FOUND), F.lit(0)))
    return _described(matches, path)


def seed_findings(spark: SparkSession, n: int = SEEDS) -> DataFrame:
    """Labelled findings to start with: found, path, secret (1 or 0). All are made up, from digests of row numbers.

    They show common forms of secrets, and of harmless values that look alike or follow the same names. Findings
    that people have reviewed can be added or take their place.
    """
    seed = F.col("id").cast("string")
    hexes, letters = F.sha1(seed), F.regexp_replace(F.base64(F.unhex(F.sha2(seed, 256))), "[^A-Za-z0-9]", "")
    pick = lambda words, salt: F.element_at(F.array(*map(F.lit, words)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(words))) + 1).cast("int"))
    secret_name, harmless_name = pick(SECRET_NAMES.split("|"), 1), pick(HARMLESS_NAMES.split("|"), 2)
    equals, word = pick([" = \"", ": ", "=", ":\"", " = '"], 3), lambda salt: pick(DICTIONARY, salt)
    number = F.pmod("id", F.lit(9000)).cast("string")
    identifier = F.concat_ws("_", word(4), word(5), word(6), word(7), F.pmod("id", F.lit(100)).cast("string"))
    uuid = F.regexp_replace(F.substring(hexes, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    prose = F.concat(*[pick(SYLLABLES, k) for k in range(20, 23)], pick(["", *SYLLABLES], 23), pick(["", *SYLLABLES], 24))
    prose = F.when(F.length(prose) < 8, F.concat(prose, F.lit("tion"))).otherwise(prose)
    ended = F.concat(F.when(F.col("id") % 5 == 0, F.initcap(prose)).otherwise(prose), pick(["", "", ".", "!", ").", ":", "..."], 25))
    placeholder = F.concat(pick(["${", "<", "{{", "self.", "os.environ["], 26), word(27), pick(["_", "-"], 28), word(29), pick(["}", ">", "}}", "", "()"], 30))
    placeholder = F.when(F.col("id") % 2 == 0, F.upper(placeholder)).otherwise(placeholder)
    password = F.concat(F.initcap(word(31)), number, pick(["!", "#", "$", "", "?x"], 32), F.substring(letters, 1, 4))
    body = F.when(F.col("id") % 3 == 0, F.regexp_replace(letters, "[0-9]", "")).otherwise(letters)
    forms = [
        (F.concat(secret_name, equals, hexes), 1),
        (F.concat(secret_name, equals, F.substring(letters, 1, 32)), 1),
        (F.concat(secret_name, equals, F.substring(letters, 1, 12)), 1),
        (F.concat(secret_name, equals, password), 1),
        (F.concat(secret_name, equals, F.repeat(body, (F.col("id") % 8 + 1).cast("int"))), 1),
        (F.concat(word(8), equals, F.substring(letters, 1, 40)), 1),
        (F.concat(pick(["postgres://", "https://", "amqp://"], 33), word(34), F.lit(":"), F.when(F.col("id") % 2 == 0, prose).otherwise(F.substring(letters, 1, 10)), F.lit("@")), 1),
        (F.concat(F.lit("-----BEGIN PRIVATE KEY-----\n"), F.repeat(body, (F.col("id") % 20 + 1).cast("int")), pick(["\n-----END PRIVATE KEY-----", ""], 35)), 1),
        (F.concat(harmless_name, pick([" ", ": ", " = "], 9), hexes), 0),
        (F.concat(harmless_name, equals, uuid), 0),
        (F.concat(secret_name, equals, identifier), 0),
        (F.concat(word(10), F.lit(" "), identifier), 0),
        (F.concat(secret_name, equals, ended), 0),
        (F.concat(secret_name, equals, word(12), pick(["-", "/", ""], 13), prose), 0),
        (F.concat(secret_name, equals, placeholder), 0),
    ]
    form = F.pmod(F.xxhash64("id"), F.lit(len(forms)))
    choose = lambda k: F.coalesce(*[F.when(form == i, f[k] if k == 0 else F.lit(f[k])) for i, f in enumerate(forms)])
    in_tests = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(10)) == 0
    path = F.when(in_tests, "src/tests/data").otherwise("src/main")
    return spark.range(n).select(choose(0).alias("found"), path.alias("path"), F.when(in_tests, 0).otherwise(choose(1)).alias("secret"))


def train(labelled: DataFrame) -> str:
    """A SQL expression over a finding ``f`` that gives the share of trees which take it for a secret.

    ``labelled`` has found (the value with its name), path and secret (1 or 0). Without both kinds
    there is nothing to tell apart, and every candidate counts as a secret.
    """
    rows = labelled.filter("found IS NOT NULL AND secret IN (0, 1)").select(_finding(F.col("found"), F.col("path")).alias("f"), F.col("secret").cast("double").alias("label"))
    rows = rows.filter("f.value != ''").select(array_to_vector("f.features").alias("features"), "label")
    if rows.select("label").distinct().count() < 2:
        return "1.0D"
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="0.6").fit(rows)
    trees = ", ".join(_trees(forest.toDebugString))
    step = "2 * n + if(f.features[t.feature[n]] <= t.limit[n], 1, 2)"
    leaf = f"aggregate(sequence(1, {DEPTH}), 0, (n, i) -> {step}) - {2**DEPTH - 1}"
    return f"aggregate(array({trees}), 0.0D, (total, t) -> total + t.leaf[{leaf}]) / {TREES}"


def _trees(described: str) -> list[str]:
    """Each tree of a described forest as a SQL struct of complete levels: the children of node n are 2 n + 1 and 2 n + 2."""
    out = []
    for tree in re.split(r"\n\s*Tree \d+[^\n]*:\n", described)[1:]:
        lines = iter([line.strip() for line in tree.splitlines() if line.strip()])
        inner = 2**DEPTH - 1
        feature, limit, leaf = [0] * inner, [0.0] * inner, [0.0] * (inner + 1)

        def read(at: int) -> None:
            line = next(lines)
            if line.startswith("Predict"):
                first = last = at
                while first < inner:  # an early leaf fills all below it
                    first, last = 2 * first + 1, 2 * last + 2
                leaf[first - inner : last - inner + 1] = [float(line.split(":")[1])] * (last - first + 1)
                return
            chosen, most = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            feature[at], limit[at] = int(chosen), float(most)
            read(2 * at + 1)
            next(lines)  # the matching Else
            read(2 * at + 2)

        read(0)
        numbers = lambda values: f"array({', '.join(f'{v!r}D' if isinstance(v, float) else str(v) for v in values)})"
        out.append(f"named_struct('feature', {numbers(feature)}, 'limit', {numbers(limit)}, 'leaf', {numbers(leaf)})")
    return out


def with_secrets(docs: DataFrame, forest: str, column: str = "secrets", path: str = "source", least: float = 0.5) -> DataFrame:
    """``docs`` with a new ``column``: an array of the secrets in the text.

    Each has name, value, score, and the text found ``before`` and ``after`` the value. A null or empty text has none; a
    null path counts as no path. Values that occur again count once.
    """
    listed = docs.withColumn(column, findings(F.col("text").cast("string"), F.coalesce(F.col(path).cast("string"), F.lit(""))))
    scored = F.expr(f"transform({column}, f -> struct(f.name AS name, f.value AS value, {forest} AS score, f.before AS before, f.after AS after))")
    return listed.withColumn(column, F.filter(scored, lambda f: f.score >= least))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per secret found: doc_id, name, value_sha256, length, score, start (its first character in the text).

    The value itself is not given out. ``labelled`` trains the forest (see ``train``); by default the seed findings do.
    Null and empty texts, and an empty table, give no rows. Rows that repeat are scanned each. Other columns are ignored.
    """
    forest = train(labelled if labelled is not None else seed_findings(docs.sparkSession))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("source"))
    found = with_secrets(rows, forest).filter("size(secrets) > 0").withColumn("s", F.explode("secrets"))
    start = F.expr("locate(concat(s.before, s.value), text) + length(s.before)").cast("long")
    return found.select("doc_id", "s.name", F.sha2("s.value", 256).alias("value_sha256"), F.length("s.value").alias("length"), "s.score", start.alias("start"))


def redacted(docs: DataFrame, labelled: DataFrame | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; n_chars, if there is such a column, follows the text.

    A secret is replaced wherever it follows its name; one with a digit and at least ``REPEATED`` characters also
    where it stands without. All rows and columns stay, whatever their names; null and empty texts stay as they are.
    """
    forest = train(labelled if labelled is not None else seed_findings(docs.sparkSession))
    column = "secrets"
    while column in map(str.lower, docs.columns):
        column += "_found"
    found = with_secrets(docs, forest, column)

    def replace(text: Column, s: Column) -> Column:
        named = F.replace(text, F.concat(s.before, s.value, s.after), F.concat(s.before, F.lit(mark), s.after))
        return F.when((F.length(s.value) >= REPEATED) & s.value.rlike("[0-9]"), F.replace(named, s.value, F.lit(mark))).otherwise(named)

    # Longer values first, so that one inside another doesn't break it.
    parts = lambda s: [s[n].alias(n) for n in ("value", "before", "after")]
    values = F.array_sort(F.transform(column, lambda s: F.struct((-F.length(s.value)).alias("order"), *parts(s))))
    clean = F.aggregate(values, F.col("text").cast("string"), replace)
    out = found.withColumn("text", F.when(F.size(column) > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))
    return out.select(*docs.columns)
