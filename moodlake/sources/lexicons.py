"""Lexicon loading for the rule-based scorer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.schemas import LEXICON
from moodlake.sources import layers
from moodlake.sources.tables import create_literal_df

# Common English degree adverbs and negations, for lexicons that only contain sentiment words.
_MODIFIERS = {
    "booster": """
        absolutely amazingly awfully completely considerably decidedly deeply enormously entirely
        especially exceptionally extremely fabulously fully greatly highly hugely incredibly
        intensely majorly more most particularly purely quite really remarkably so substantially
        thoroughly totally tremendously unbelievably unusually utterly very
    """,
    "dampener": """
        almost barely hardly kinda less little marginally occasionally partly scarcely slightly
        somewhat sorta
    """,
    "negator": """
        ain't aint aren't arent can't cannot cant couldn't couldnt despite didn't didnt doesn't
        doesnt don't dont hadn't hadnt hasn't hasnt haven't havent isn't isnt neither never none
        nope nor not nothing nowhere rarely seldom shouldn't shouldnt wasn't wasnt weren't werent
        without won't wont wouldn't wouldnt
    """,
}

# Common positive and negative words, keyed by valence.
_STARTER_WORDS = {
    3.0: "adore amazing awesome best brilliant excellent fantastic great love perfect wonderful",
    2.0: "beautiful enjoy friendly fun glad good happy helpful nice recommend thanks :) :-) :d",
    1.0: "calm clean cool decent easy fair fine like reliable smooth solid useful ;)",
    -1.0: "boring delay doubt dull late meh noisy odd slow tired :/",
    -2.0: "angry annoying bad broken fail faulty poor problem rude sad ugly useless :( :-(",
    -3.0: "awful disaster disgusting furious hate horrible nightmare scam terrible worst",
}


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Load a lexicon as unique rows of (token, kind, valence).

    A `.txt` or `.tsv` file holds a token and its valence in the first two tab-separated fields,
    as in the published VADER lexicon; the built-in modifiers are added to it. Any other path is
    read as a Parquet table with all three columns.
    """
    if not path.endswith((".txt", ".tsv")):
        return layers.read_layer(spark, path, LEXICON)
    raw_df = spark.read.csv(
        path, schema="token string, valence double", sep="\t", quote=""
    )
    by_token = raw_df.dropna().groupBy(F.lower("token").alias("token"))
    return _with_modifiers(by_token.agg(F.avg("valence").alias("valence")))


def build_starter_lexicon(spark: SparkSession) -> DataFrame:
    """Build a small demo lexicon. Production use requires a full lexicon."""
    entries = (
        {"token": token, "valence": valence}
        for valence, text in _STARTER_WORDS.items()
        for token in text.split()
    )
    return _with_modifiers(
        create_literal_df(spark, entries, "token: string, valence: double")
    )


def _with_modifiers(words: DataFrame) -> DataFrame:
    modifiers = {
        token: kind for kind, text in _MODIFIERS.items() for token in text.split()
    }
    entries = (
        {"token": token, "kind": kind, "valence": 0}
        for token, kind in modifiers.items()
    )
    sentiment_df = words.filter(~F.col("token").isin(*modifiers)).withColumn(
        "kind", F.lit("word")
    )
    fields = "token: string, kind: string, valence: double"
    return create_literal_df(words.sparkSession, entries, fields).unionByName(
        sentiment_df
    )
