"""Cluster free-text job titles into role families.

Rule-based normalization reduces each title to a *role* by removing seniority, teams and employment
terms, and by resolving abbreviations and translations. Equivalent roles are then inferred from the
skills their postings require, so 'etl developer' is grouped with 'data engineer' without an explicit
synonym list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.keywords import keywords_from_text
from jobatlas.functions.text import is_present
from jobatlas.functions.titles import role_name, seniority
from jobatlas.operators.components import connected_components
from jobatlas.operators.keyed import last_per_key
from jobatlas.operators.lookup import lookup_join
from jobatlas.sources.folders import materialize


def group_role_titles(
    jobs: DataFrame,
    established_share: float = 0.005,
    merge_threshold: float = 0.9,
    min_similarity: float = 0.4,
) -> DataFrame:
    """Return each title with its seniority, role, `role_family`, and posting counts for the title and family.

    A role is established if it has at least `established_share` of all postings. Established roles are
    merged into one family if the cosine similarity of their skill counts reaches `merge_threshold`. Every
    other role is assigned to its nearest established role if the mean of the skill and word similarities
    reaches `min_similarity`, and otherwise forms its own family. A family is named after its most frequent role.
    Titles without a role, such as 'senior (remote)', get a null role and family.
    """
    jobs_with_title = jobs.filter(is_present(F.col("job_title")))
    titles = materialize(_parse_titles(jobs_with_title))
    total_jobs = titles.agg(F.sum("num_of_jobs")).first()[0] or 0
    roles = materialize(
        titles.dropna(subset="node")
        .groupBy("node")
        .agg(
            _most_frequent("wording", "num_of_jobs").alias("role"),
            F.sum("num_of_jobs").alias("role_jobs"),
        )
        .withColumn("established", F.col("role_jobs") >= established_share * total_jobs)
    )

    similarities = materialize(
        _cosine_similarities(_build_role_vectors(jobs_with_title, titles, roles))
    )
    established_edges = similarities.filter(
        F.col("established") & (F.col("skills") >= merge_threshold)
    )
    mean_similarity = (F.col("skills") + F.col("words")) / 2
    candidate_edges = similarities.filter(
        ~F.col("established") & (mean_similarity >= min_similarity)
    )
    edges = established_edges.unionByName(
        last_per_key(candidate_edges, ["node"], [mean_similarity, "other"])
    )

    grouped = roles.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    families = grouped.groupBy("root").agg(
        _most_frequent("role", "role_jobs").alias("role_family"),
        F.sum("role_jobs").alias("family_jobs"),
    )
    roles_with_family = materialize(grouped.join(families, "root"))
    columns = (
        "job_title",
        "seniority",
        "role",
        "role_family",
        "num_of_jobs",
        "family_jobs",
    )
    return lookup_join(titles, roles_with_family, ["node"]).select(*columns)


def _most_frequent(value_col: str, count_col: str) -> Column:
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def _parse_titles(jobs: DataFrame) -> DataFrame:
    """Parse each distinct title. The role key, `node`, uses sorted words because word order varies by language."""
    title = F.col("job_title")
    normalized_role = F.nullif(role_name(title), F.lit(""))
    return (
        jobs.groupBy(title)
        .agg(F.count("*").alias("num_of_jobs"))
        .withColumns({"seniority": seniority(title), "wording": normalized_role})
        .withColumn("node", F.array_join(F.sort_array(F.split("wording", " ")), " "))
    )


def _build_role_vectors(
    jobs: DataFrame, titles: DataFrame, roles: DataFrame
) -> DataFrame:
    """Build L2-normalized skill and word vectors for each role, with one row per feature."""
    job_skills = jobs.select(
        "job_title", F.explode(keywords_from_text(F.col("keywords"))).alias("feature")
    )
    title_skill_counts = job_skills.groupBy("job_title", "feature").count()
    skills = lookup_join(
        title_skill_counts, titles.select("job_title", "node"), ["job_title"], "inner"
    )
    words = roles.select(
        "node", F.lit(False), F.explode(F.split("node", " ")), F.lit(1)
    )
    counts = materialize(
        skills.select("node", F.lit(True).alias("is_skill"), "feature", "count")
        .union(words)
        .groupBy("node", "is_skill", "feature")
        .agg(F.sum("count").alias("count"))
    )
    norms = counts.groupBy("node", "is_skill").agg(
        F.sqrt(F.sum(F.pow("count", 2))).alias("length")
    )
    role_norms = norms.join(roles.select("node", "established"), "node")
    counts_with_norms = lookup_join(counts, role_norms, ["node", "is_skill"], "inner")
    return materialize(
        counts_with_norms.withColumn("weight", F.col("count") / F.col("length")).drop(
            "count", "length"
        )
    )


def _cosine_similarities(role_vectors: DataFrame) -> DataFrame:
    """Compute skill and word cosine similarities to each established role. The share threshold bounds the fan-out."""
    established = role_vectors.filter("established").select(
        "is_skill",
        "feature",
        F.col("node").alias("other"),
        F.col("weight").alias("other_weight"),
    )
    product = F.col("weight") * F.col("other_weight")
    return (
        lookup_join(role_vectors, established, ["is_skill", "feature"], "inner")
        .groupBy("node", "established", "other")
        .agg(
            F.sum(F.when(F.col("is_skill"), product).otherwise(0)).alias("skills"),
            F.sum(F.when(~F.col("is_skill"), product).otherwise(0)).alias("words"),
        )
    )
