"""Removal of boilerplate lines, found with a log-template tree.

The tree has a fixed depth: a line goes down by its number of tokens and then
by its first tokens, in which anything with a digit counts as one variable. Lines
that share a leaf are alike in length and beginning. Every line is a possible
template, and the lines of its leaf that agree with most of it belong to it,
whatever their variable fields hold. Templates that recur across documents are
boilerplate. The commonest lines of a leaf are tried first, and what belongs to
them is taken out. Once they no longer recur, the lines left are compared with
those that share a segment of tokens, so that no template is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powertrail.llm.sizes import small_side
from powertrail.operators.pinning import pinned
from powertrail.operators.staging import stable

#: First tokens that choose the leaf; all tokens of a shorter line.
DEPTH = 3
#: Different texts that a template must occur in.
MIN_TEXTS = 10
#: Share of a template's tokens behind the first ones that a line must have, each in its place. Up to six tokens, all must agree.
AGREEMENT = 0.7
#: Words that a template and its lines have in common at least, so that numbers, brackets or a single word are no template.
FIXED_WORDS = 2
#: Lines of a leaf that are tried as templates at once.
TRIED = 16


def _masked(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), F.lit("<*>")).otherwise(token)


def _recurring(lines: DataFrame, min_texts: int) -> DataFrame:
    """Leaves whose lines stand in at least `min_texts` different texts."""
    return (lines.groupBy("leaf", "content").agg(F.lit(1)).groupBy("leaf").agg(F.count("*").alias("texts"))
            .where(F.col("texts") >= min_texts).select("leaf"))


def _agree() -> Column:
    """Whether `tokens` has enough of the tokens of `template`, each in its place, and some words among them."""
    same = F.filter(F.zip_with("tokens", "template", lambda a, b: F.when(a == b, a)), lambda token: token.isNotNull())
    first = F.least(F.size("tokens"), F.lit(DEPTH))
    return (F.size(same) - first >= AGREEMENT * (F.size("tokens") - first)) & (_words(same) >= FIXED_WORDS)


def _words(tokens: Column | str) -> Column:
    return F.size(F.filter(tokens, lambda token: token.rlike(r"\p{L}")))


def _boilerplate(members: DataFrame, texts: DataFrame, min_texts: int) -> DataFrame:
    """The forms that belong to a template with lines in `min_texts` texts, from its members (template_form, form)."""
    recurring = (members.join(texts, "form").select("template_form", "content").distinct()
                 .groupBy("template_form").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_texts).select("template_form"))
    return members.join(recurring, "template_form", "left_semi").select("form").distinct()


def _sharing_segments(forms: DataFrame, min_texts: int) -> DataFrame:
    """The members (template_form, form) of all templates that can recur.

    Tokens behind the first ones are cut into one segment more than a member
    may have other tokens, so each member has a segment in common with its template.
    """
    behind = F.greatest(F.size("tokens") - DEPTH, F.lit(0))
    others = behind - F.ceil(AGREEMENT * behind).cast("int")
    start = lambda i: F.floor(i.cast("bigint") * behind / (others + 1)).cast("int")
    segment = lambda i: F.xxhash64("leaf", i, F.slice("tokens", DEPTH + 1 + start(i), start(i + 1) - start(i)))
    segments = stable(forms.select("form", "texts", F.explode(F.transform(F.sequence(F.lit(0), others), segment)).alias("segment")))
    shared = segments.groupBy("segment").agg(F.sum("texts").alias("all"), F.count("*").alias("forms")).where("forms > 1").select("segment", "all")
    able = (segments.join(shared, "segment").groupBy("form").agg((F.max("texts") + F.sum(F.col("all") - F.col("texts"))).alias("most"))
            .where(F.col("most") >= min_texts).select("form"))
    templates = segments.join(able, "form", "left_semi").select("segment", F.col("form").alias("template_form"))
    met = templates.join(segments, "segment").select("template_form", "form").distinct()
    return (met.join(forms.select("form", "tokens"), "form")
            .join(forms.select(F.col("form").alias("template_form"), F.col("tokens").alias("template")), "template_form")
            .where(_agree()).select("template_form", "form"))


def template_lines(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """The boilerplate lines of the documents' texts: (content, line_no), content being xxhash64 of the text."""
    text = F.col("text")
    tokens = F.split(F.btrim("line", F.lit(" \t\r\x0b\x0c")), "[ \t\r\x0b\x0c]+")  # however deep the line is indented
    lines = docs.select(F.xxhash64(text).alias("content"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = (pinned(lines.select("content", "line_no", tokens.alias("tokens"))).where(_words("tokens") >= FIXED_WORDS)
             .withColumn("leaf", F.xxhash64(F.size("tokens"), F.transform(F.slice("tokens", 1, DEPTH), _masked))))
    leaves = stable(_recurring(lines, min_texts))
    # Lines that differ in variables only have one form.
    lines = stable(lines.join(small_side(leaves), "leaf", "left_semi").dropDuplicates(["content", "line_no"])
                   .withColumn("tokens", F.transform("tokens", _masked)).withColumn("form", F.xxhash64("tokens")))
    texts = lines.select("form", "content").distinct()
    forms = stable(lines.groupBy("leaf", "form").agg(F.first("tokens").alias("tokens"))
                   .join(texts.groupBy("form").agg(F.count("*").alias("texts")), "form"))
    # As many texts of a form as show that it recurs.
    texts = stable(texts.withColumn("n", F.row_number().over(Window.partitionBy("form").orderBy("content")))
                   .where(F.col("n") <= min_texts).drop("n"))
    found, left, open_ = forms.select("form").limit(0), forms.limit(0), forms
    while not open_.isEmpty():
        commonest = Window.partitionBy("leaf").orderBy(F.desc("texts"), "form")
        tried = (open_.select("leaf", "form", "texts").withColumn("n", F.row_number().over(commonest)).where(F.col("n") <= TRIED)
                 .select("form").join(open_, "form").select("leaf", F.col("form").alias("template_form"), F.col("tokens").alias("template")))
        members = stable(open_.join(tried, "leaf").where(_agree()).select("template_form", "form"))
        taken = stable(_boilerplate(members, texts, min_texts))
        found = found.union(taken)
        marked = open_.join(taken.withColumn("taken", F.lit(True)), "form", "left")
        fruitful = small_side(stable(marked.where("taken").select("leaf").distinct()))
        left = left.union(open_.join(fruitful, "leaf", "left_anti").select(*forms.columns))
        open_ = stable(marked.where("taken is null").join(fruitful, "leaf", "left_semi").select(*forms.columns))
    left = stable(left)
    found = found.union(_boilerplate(stable(_sharing_segments(left, min_texts)), texts, min_texts))
    return lines.join(small_side(stable(found)), "form", "left_semi").select("content", "line_no")


def without_template_lines(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Drop lines whose template recurs in `min_texts` or more different texts from (doc_id, text).

    Copies of one text count once, so copying a document makes none of its
    lines boilerplate. Returns one row per row: `doc_id`, `n_lines`,
    `n_dropped`, and `text` without the dropped lines, everything else
    unchanged. Empty lines separate paragraphs and always stay, as do lines
    with fewer than two words (brackets, numbers, rows of a table). NULL stays
    NULL with no lines. Repeated rows are treated alike; a line may have any
    length, and an empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text")
    dropped = template_lines(docs, min_texts).groupBy("content").agg(F.collect_set("line_no").alias("dropped"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    return (docs.withColumn("content", F.xxhash64("text")).join(dropped, "content", "left")
            .select("doc_id", F.coalesce(F.when(F.col("text").isNotNull(), F.size(lines)), F.lit(0)).alias("n_lines"),
                    F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")).alias("text")))


def boilerplate_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return without_template_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
