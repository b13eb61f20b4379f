"""Prescriber-level analysis: shared identities, prescribing clusters, specialty fill.

* ``shared_identity_groups`` links prescriber numbers that share a name within
  a state or a city and takes the transitive closure with distributed
  connected components.
* ``prescriber_drug_clusters`` groups prescribers by their drug mix with
  MLlib k-means on normalised drug-presence vectors.
* ``predict_specialty`` learns specialties from the drugs prescribed, by naive
  Bayes on the same vectors, and names one for every prescriber that lacks it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, IndexToString, Normalizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.functions import columns as C
from rxlens.operators.graph import connected_components, star_edges
from rxlens.plans.presets import CLEAN_TABLES_SQL

_L = T.LongType()


def shared_identity_groups(claims: DataFrame) -> DataFrame:
    """Prescriber numbers that likely belong to one person, as groups of two or more.

    Two numbers are linked when they share a trimmed, upper-cased full name and
    either a state or a (non-null) city; groups are the transitive closure.
    ``group_id`` is the group's smallest number by code point.
    """
    named = claims.select(
        "presc_id", C.normalized_key("presc_full_name").alias("name_key"), "presc_state", "presc_city"
    ).where(F.col("name_key") != "")
    by_state = star_edges(named.where(F.col("presc_state").isNotNull()), "presc_id", ["name_key", "presc_state"])
    by_city = star_edges(named.where(F.col("presc_city").isNotNull()), "presc_id", ["name_key", "presc_city"])
    components = connected_components(by_state.unionByName(by_city))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast(_L).alias("group_size"))
    return (
        components.join(sizes, "component")
        .where(F.col("group_size") >= 2)
        .select(F.col("node").alias("presc_id"), F.col("component").alias("group_id"), "group_size")
    )


def _drug_documents(claims: DataFrame) -> DataFrame:
    """One row per prescriber with the set of drugs it prescribes and its claim rows.

    The set is built with a map-side combine and is bounded by the drug
    vocabulary, however many rows a prescriber has (one organisation may hold
    a large share of all rows).
    """
    return claims.groupBy("presc_id").agg(
        F.collect_set("drug_name").alias("drugs"),
        F.count(F.lit(1)).cast(_L).alias("claim_rows"),
    )


def _drug_vectorizer(docs: DataFrame, output: str) -> CountVectorizer:
    """0/1 vectors over every drug that occurs, however many there are."""
    drugs = docs.select(F.explode("drugs").alias("drug")).distinct().count()
    return CountVectorizer(inputCol="drugs", outputCol=output, minDF=1.0, binary=True, vocabSize=max(drugs, 1))


def prescriber_drug_clusters(claims: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster prescribers by drug mix: presc_id, cluster, claim_rows, distinct drugs.

    Each prescriber is a 0/1 vector of the drugs it prescribes, scaled to unit
    length and clustered by k-means under cosine distance.
    """
    docs = _drug_documents(claims)
    pipeline = Pipeline(
        stages=[
            _drug_vectorizer(docs, "counts"),
            Normalizer(inputCol="counts", outputCol="features", p=2.0),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", distanceMeasure="cosine"),
        ]
    )
    model = pipeline.fit(docs)
    return model.transform(docs).select(
        "presc_id",
        F.col("cluster").cast(T.IntegerType()),
        "claim_rows",
        F.size("drugs").cast(_L).alias("distinct_drugs"),
    )


def predict_specialty(mix: DataFrame) -> DataFrame:
    """(presc_id, presc_description, role, predicted) of every prescriber of a drug mix.

    ``presc_description`` is the prescriber's registered specialty, the first in
    code-point order if rows differ.  ``role`` is 'missing' where there is none,
    'held_out' for the fifth of the others that the number's last digit but one
    picks, and 'training' for the rest.  ``predicted`` is learned from the drugs of
    the training prescribers and null for them; a prescriber without any drug gets
    their commonest specialty.

    The model holds one number per specialty and drug, however many prescribers
    there are.
    """
    held_out = F.expr("(presc_id - pmod(presc_id, 10)) div 10 % 5 = 0")
    docs = mix.groupBy("presc_id").agg(
        F.min("presc_description").alias("presc_description"), F.collect_set("drug_name").alias("drugs")
    )
    role = F.when(F.col("presc_description").isNull(), "missing").when(held_out, "held_out").otherwise("training")
    docs = docs.withColumn("role", role).checkpoint()
    train = docs.where("role = 'training'")
    if train.isEmpty():
        return docs.select("presc_id", "presc_description", "role", F.lit(None).cast("string").alias("predicted"))
    if train.where(F.size("drugs") > 0).isEmpty():
        guessed = docs.withColumn("guess", F.lit(_commonest_specialty(train)))
    else:
        specialties = StringIndexer(inputCol="presc_description", outputCol="label").fit(train)
        vectors = _drug_vectorizer(train, "features").fit(train)
        model = NaiveBayes(smoothing=0.1).fit(vectors.transform(specialties.transform(train)))
        names = IndexToString(inputCol="prediction", outputCol="guess", labels=specialties.labelsArray[0])
        guessed = names.transform(model.transform(vectors.transform(docs)))
    predicted = F.when(F.col("role") != "training", F.col("guess")).alias("predicted")
    return guessed.select("presc_id", "presc_description", "role", predicted)


def _commonest_specialty(training: DataFrame) -> str | None:
    counts = training.groupBy("presc_description").count()
    first = counts.orderBy(F.desc("count"), "presc_description").first()
    return first["presc_description"] if first else None


def specialty_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: held-out prescribers, the share predicted right, and the share that the commonest specialty would get."""
    commonest = _commonest_specialty(predictions.where("role = 'training'"))
    right = F.avg((F.col("predicted") == F.col("presc_description")).cast("double"))
    always = F.avg((F.col("presc_description") == F.lit(commonest)).cast("double"))
    return predictions.where("role = 'held_out'").agg(
        F.count("*").alias("held_out"), right.alias("accuracy"), always.alias("commonest_accuracy")
    )


def drugs_prescribed_together(mix: DataFrame, least_percent: int = 1) -> DataFrame:
    """Pairs of drugs that at least ``least_percent`` of the prescribers use both, and how much more often than by chance.

    Only drugs that are common enough on their own are paired.  Their number
    depends on how many drugs a prescriber uses, not on how many prescribers or
    drugs there are, and pairs are counted where they arise before they are shuffled.
    """
    used = mix.where("drug_name IS NOT NULL").select("presc_id", "drug_name").distinct().checkpoint()
    n = used.select("presc_id").distinct().count()
    drugs = used.groupBy("drug_name").agg(F.count("*").alias("prescribers")).where(F.col("prescribers") * 100 >= n * least_percent)
    sets = used.join(drugs.select("drug_name"), "drug_name").groupBy("presc_id").agg(F.array_sort(F.collect_set("drug_name")).alias("drugs"))
    later = F.transform("drugs", lambda a, i: F.transform(F.slice("drugs", i + 2, F.size("drugs")), lambda b: F.struct(a.alias("drug_a"), b.alias("drug_b"))))
    pairs = sets.select(F.inline(F.flatten(later))).groupBy("drug_a", "drug_b").agg(F.count("*").alias("prescribers_both"))
    a, b = (drugs.select(F.col("drug_name").alias(f"drug_{x}"), F.col("prescribers").alias(f"prescribers_{x}")) for x in "ab")
    lift = F.col("prescribers_both") * F.lit(float(n)) / (F.col("prescribers_a") * F.col("prescribers_b"))
    return (
        pairs.where(F.col("prescribers_both") * 100 >= n * least_percent)
        .join(a, "drug_a")
        .join(b, "drug_b")
        .select("drug_a", "drug_b", "prescribers_a", "prescribers_b", "prescribers_both", lift.alias("lift"))
    )


DRUGS_PRESCRIBED_TOGETHER_SQL = """
WITH used AS (SELECT DISTINCT presc_id, drug_name FROM partd_drug_mix WHERE drug_name IS NOT NULL),
drugs AS (SELECT drug_name, count(*) AS n FROM used GROUP BY drug_name),
pairs AS (
  SELECT a.drug_name AS drug_a, b.drug_name AS drug_b, count(*) AS prescribers_both
  FROM used AS a JOIN used AS b ON a.presc_id = b.presc_id AND a.drug_name < b.drug_name GROUP BY 1, 2)
SELECT drug_a, drug_b, a.n AS prescribers_a, b.n AS prescribers_b, prescribers_both,
       prescribers_both * total / (a.n * b.n) AS lift
FROM pairs JOIN drugs AS a ON drug_a = a.drug_name JOIN drugs AS b ON drug_b = b.drug_name
CROSS JOIN (SELECT CAST(count(DISTINCT presc_id) AS DOUBLE) AS total FROM used)
WHERE 100 * prescribers_both >= total
"""

# The identity groups as a transitive closure in SQL (a brute-force statement
# of the same result, practical for small tables).
SHARED_IDENTITY_GROUPS_SQL = CLEAN_TABLES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, named AS (
  SELECT DISTINCT presc_id, upper(trim(presc_full_name, ' ')) AS name_key, presc_state, presc_city
  FROM clean_claims WHERE upper(trim(presc_full_name, ' ')) <> ''),
links AS (
  SELECT a.presc_id AS src, b.presc_id AS dst FROM named a JOIN named b
    ON a.name_key = b.name_key AND a.presc_state = b.presc_state WHERE a.presc_id <> b.presc_id
  UNION
  SELECT a.presc_id, b.presc_id FROM named a JOIN named b
    ON a.name_key = b.name_key AND a.presc_city = b.presc_city WHERE a.presc_id <> b.presc_id),
reach(node, root) AS (
  SELECT DISTINCT src, src FROM links
  UNION
  SELECT l.dst, r.root FROM reach r JOIN links l ON l.src = r.node),
comp AS (SELECT node, min(root) AS group_id FROM reach GROUP BY node),
sizes AS (SELECT group_id, count(*) AS group_size FROM comp GROUP BY group_id)
SELECT node AS presc_id, comp.group_id, group_size FROM comp JOIN sizes ON comp.group_id = sizes.group_id
WHERE group_size >= 2
"""
