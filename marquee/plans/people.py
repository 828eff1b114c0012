"""Careers of the people credited in landed movie records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import DIRECTOR_JOB, RELEASED, clean_projection
from marquee.sources.tables import Tables


def _credit(person: Column, name: Column, acted: Column, directed: Column) -> Column:
    return F.struct(person.alias("person_id"), name.alias("name"), acted.alias("acted"),
                    directed.alias("directed"))


def credited_people(raw: DataFrame) -> DataFrame:
    """One row for each credit of a released, titled record: movie, release_date, person_id, name,
    acted and directed. Only these fields of the lists are read."""
    no = F.lit(False)
    cast = F.zip_with("credits.cast.id", "credits.cast.name",
                      lambda person, name: _credit(person, name, F.lit(True), no))
    named = F.zip_with("credits.crew.name", "credits.crew.job",
                       lambda name, job: F.struct(name.alias("name"), job.alias("job")))
    crew = F.zip_with("credits.crew.id", named, lambda person, m: _credit(
        person, m["name"], no, F.coalesce(m["job"] == DIRECTOR_JOB, no)))
    return raw.filter(F.col("id").isNotNull() & F.col("title").isNotNull() & (F.col("status") == RELEASED)) \
        .select(F.col("id").alias("movie"), clean_projection()["release_date"].alias("release_date"),
                F.explode(F.flatten(F.array_compact(F.array(cast, crew)))).alias("credit")) \
        .select("movie", "release_date", "credit.*").filter("person_id IS NOT NULL")


def careers(raw: DataFrame) -> DataFrame:
    """One row per person id: the most frequent spelling of the name, the number of spellings, movies,
    those acted in and directed, and the first and last release.

    A credit counts once for the person and once for the spelling. Both are reduced together, first by
    movie, so records that repeat a movie are combined before they are shuffled.
    """
    counted = credited_people(raw).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("whole")) \
        .withColumn("spelling", F.when(~F.col("whole"), F.col("name"))).filter("whole OR spelling IS NOT NULL")
    by_movie = counted.groupBy("person_id", "whole", "spelling", "movie").agg(
        F.bool_or("acted").alias("acted"), F.bool_or("directed").alias("directed"),
        F.min("release_date").alias("first_release"), F.max("release_date").alias("last_release"))
    by_spelling = by_movie.groupBy("person_id", "whole", "spelling").agg(
        F.count(F.lit(1)).alias("movies"), F.count_if("acted").alias("acted"),
        F.count_if("directed").alias("directed"), F.min("first_release").alias("first_release"),
        F.max("last_release").alias("last_release"))
    frequent = F.min(F.when(~F.col("whole"), F.struct(-F.col("movies"), "spelling")))
    return by_spelling.groupBy("person_id").agg(
        frequent["spelling"].alias("name"), F.count_if(~F.col("whole")).alias("spellings"),
        *[F.max(F.when(F.col("whole"), F.col(c))).alias(c)
          for c in ("movies", "acted", "directed", "first_release", "last_release")])


def person_careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One career per real person, whatever the spelling of the name."""
    return careers(Tables(spark, tables_dir).raw())


PERSON_CAREERS_SQL = """
WITH r AS (
  SELECT id AS movie, credits, try_cast(CASE WHEN length(release_date) = 4 THEN release_date || '-01-01'
                                             ELSE release_date END AS DATE) AS released
  FROM movie_raw WHERE id IS NOT NULL AND title IS NOT NULL AND status = 'Released'),
c AS (
  SELECT movie, released, p.id AS person_id, p.name AS name, true AS acted, false AS directed
  FROM (SELECT *, unnest(credits."cast") AS p FROM r)
  UNION ALL
  SELECT movie, released, p.id, p.name, false, coalesce(p.job = 'Director', false)
  FROM (SELECT *, unnest(credits.crew) AS p FROM r)),
s AS (SELECT person_id, name, count(DISTINCT movie) AS n FROM c WHERE name IS NOT NULL GROUP BY ALL),
t AS (SELECT person_id, first(name ORDER BY n DESC, name) AS name, count(*) AS spellings FROM s GROUP BY person_id)
SELECT person_id, any_value(t.name) AS name, coalesce(any_value(spellings), 0) AS spellings,
       count(DISTINCT movie) AS movies, count(DISTINCT movie) FILTER (WHERE acted) AS acted,
       count(DISTINCT movie) FILTER (WHERE directed) AS directed,
       min(released) AS first_release, max(released) AS last_release
FROM c LEFT JOIN t USING (person_id) WHERE person_id IS NOT NULL GROUP BY person_id
"""
