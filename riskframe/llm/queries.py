"""Jobs over the document tables of one folder, each (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import languages, licenses, mixing, neardup, personal, pieces, quality, suffixes, tokencounts


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def vocabulary_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.license_report(read_documents(spark, folder))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page; text models are learnt from the labelled documents."""
    return languages.identify_languages(spark.read.parquet(os.path.join(folder, "pages.parquet")), read_documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every text, with the next best segmentations and a hash of the text decoded from the ids."""
    model = vocabulary_file()
    decoded = pieces.decode_pieces(pieces.encode_texts(read_documents(spark, folder), model), model)
    return decoded.withColumns({"n_pieces": F.size("ids"), "decoded_sha256": F.sha2("decoded", 256)}).drop("decoded")


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    return suffixes.repeat_report(read_documents(spark, folder))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    return personal.personal_data_report(read_documents(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(read_documents(spark, folder))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mixture_report(read_documents(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    return neardup.near_duplicate_classes(read_documents(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return tokencounts.token_report(read_documents(spark, folder), file.read())
