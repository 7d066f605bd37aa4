"""Uplift modelling on Spark: prepare raw files, analyse an experiment, and score or explain new rows."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from liftscope.operators.dictionary import build_dictionary
from liftscope.operators.profiling import value_domains
from liftscope.plans.analyze import analyze
from liftscope.plans.bundle import Bundle, promote
from liftscope.plans.config import AnalysisConfig
from liftscope.plans.explain import ExplainSettings, explain_bundle
from liftscope.plans.prepare import PrepareConfig, Prepared, prepare
from liftscope.plans.refit import fit_bundle
from liftscope.plans.score import score_table
from liftscope.session import build_session
from liftscope.sources import storage
from liftscope.sources.outputs import get_latest_version, publishing
from liftscope.sources.tables import ReadOptions, read_sources, read_table, scan


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        spark = build_session()
        for plugin in args.plugin:
            importlib.import_module(plugin).register()
        args.run(spark, args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def read_config(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON or YAML config file. YAML requires PyYAML."""
    content = storage.read_text(spark, path)
    if not path.lower().endswith((".yml", ".yaml")):
        return json.loads(content)
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            f"Reading {path} needs PyYAML; JSON works without it."
        ) from error
    return yaml.safe_load(content)


def _profile(spark: SparkSession, given: argparse.Namespace) -> None:
    config = PrepareConfig.from_dict(read_config(spark, given.config))
    df = read_sources(spark, given.input, _read_options(given), config.required_columns)
    excluded_cols = [
        "row_id",
        "file_index",
        *config.excluded,
        *filter(None, [config.id_column]),
    ]
    with publishing(spark, given.output) as output_dir:
        tables = output_dir.write_tables(
            dictionary=build_dictionary(
                df, config.targets, config.treatment, config.score, excluded_cols
            ),
            value_domains=value_domains(df, config.targets, config.treatment),
        )
    tables["dictionary"].show(len(df.columns), truncate=False)
    print(f"Profile: {output_dir.path}")


def _prepare(spark: SparkSession, given: argparse.Namespace) -> None:
    config = PrepareConfig.from_dict(read_config(spark, given.config))
    options = _read_options(given)
    prepared = prepare(
        read_sources(spark, given.input, options, config.required_columns),
        config,
        given.output,
        evaluation=given.evaluation
        and read_sources(spark, given.evaluation, options, config.required_columns),
        dictionary=given.dictionary and scan(spark, given.dictionary, options),
    )
    prepared.folder.read_table("files").orderBy("file_index").show(truncate=False)
    print(f"Prepared: {prepared.folder.path}")


def _analyze(spark: SparkSession, given: argparse.Namespace) -> None:
    config = AnalysisConfig.from_dict(read_config(spark, given.config))
    prepared = given.prepared and Prepared.load(spark, given.prepared)
    analysis = analyze(
        (
            prepared.table
            if prepared
            else _read_and_join_tables(spark, given.input, given)
        ),
        config,
        given.output,
        evaluation=(
            _read_and_join_tables(spark, given.evaluation, given)
            if given.evaluation
            else prepared and prepared.evaluation
        ),
        preprocessor=prepared and prepared.preprocessor,
    )
    analysis.metrics.orderBy("model").show(100, truncate=False)
    print(
        f"Champion: {analysis.champion}\nResults: {analysis.folder.path}\nBundle: {analysis.bundle_path}"
    )


def _retrain(spark: SparkSession, given: argparse.Namespace) -> None:
    config_dict = (
        read_config(spark, given.config)
        if given.config
        else Bundle.load(spark, given.like).config()
    )
    config = AnalysisConfig.from_dict(config_dict)
    prepared = Prepared.load(spark, given.prepared)
    fit_bundle(prepared.table, config, given.bundle, prepared.preprocessor)
    print(f"Bundle: {given.bundle}")


def _score(spark: SparkSession, given: argparse.Namespace) -> None:
    reader, key_cols = (scan, given.keep) if given.keep else (read_table, ["row_id"])
    score_table(
        given.bundle,
        reader(spark, given.input, _read_options(given)),
        given.output,
        key_cols,
        given.model,
    )
    print(f"Scores: {get_latest_version(spark, given.output).path}")


def _explain(spark: SparkSession, given: argparse.Namespace) -> None:
    settings = ExplainSettings.from_dict(
        read_config(spark, given.config) if given.config else {}
    )
    df = scan(spark, given.input, _read_options(given))
    importances_df = explain_bundle(
        given.bundle, df, given.output, given.model, settings, given.key, given.compare
    )
    importances_df.show(truncate=False)
    print(f"Explanation: {get_latest_version(spark, given.output).path}")


def _promote(spark: SparkSession, given: argparse.Namespace) -> None:
    promote(spark, given.bundle, given.model)
    print(f"Champion: {given.model}")


def _read_options(given: argparse.Namespace) -> ReadOptions:
    return ReadOptions(
        given.delimiter,
        given.encoding,
        lenient=given.lenient,
        split_files=given.split_files,
    )


def _read_and_join_tables(
    spark: SparkSession, paths: Sequence[str], given: argparse.Namespace
) -> DataFrame:
    tables = (read_table(spark, path, _read_options(given)) for path in paths)
    return reduce(
        lambda left_df, right_df: left_df.join(right_df, "row_id", "left"), tables
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("liftscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    option_help = {
        "config": "JSON or YAML settings",
        "bundle": "bundle folder",
        "output": "output folder; each run adds a version",
        "input": "a CSV, Parquet or SAS file of raw rows",
        "prepared": "output folder of the prepare command",
        "model": "name of a saved model",
    }

    def add_command(
        name: str, handler: Any, description: str, *required_options: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=description, description=description)
        cmd.set_defaults(run=handler)
        cmd.add_argument(
            "--plugin",
            nargs="+",
            default=(),
            help="modules whose register() names your own learners",
        )
        for option in required_options:
            cmd.add_argument(f"--{option}", required=True, help=option_help[option])
        if "output" in required_options:
            cmd.add_argument(
                "--delimiter",
                default=ReadOptions.delimiter,
                help="field separator of CSV files",
            )
            cmd.add_argument(
                "--encoding",
                default=ReadOptions.encoding,
                help="text encoding of CSV and SAS files",
            )
            cmd.add_argument(
                "--lenient",
                action="store_true",
                help="fill malformed CSV records with nulls",
            )
            cmd.add_argument(
                "--split-files",
                action="store_true",
                help="split CSV files even if records span lines",
            )
        return cmd

    profile_cmd = add_command(
        "profile",
        _profile,
        "derive a feature dictionary from raw files",
        "config",
        "output",
    )
    prepare_cmd = add_command(
        "prepare",
        _prepare,
        "turn raw files into an experiment table",
        "config",
        "output",
    )
    for cmd in (profile_cmd, prepare_cmd):
        cmd.add_argument(
            "--input", nargs="+", required=True, help="raw files, stacked in this order"
        )
    prepare_cmd.add_argument(
        "--evaluation", nargs="+", help="raw files of a separate evaluation set"
    )
    prepare_cmd.add_argument(
        "--dictionary", help="a feature dictionary that selects the features"
    )

    analyze_cmd = add_command(
        "analyze", _analyze, "fit and compare effect models", "config", "output"
    )
    input_group = analyze_cmd.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--prepared", help=option_help["prepared"])
    input_group.add_argument(
        "--input",
        nargs="+",
        help="feature, label and score files that line up by row_id or position",
    )
    analyze_cmd.add_argument(
        "--evaluation", nargs="+", help="such files of a separate evaluation set"
    )

    retrain_cmd = add_command(
        "retrain",
        _retrain,
        "fit models on all rows and save a bundle",
        "prepared",
        "bundle",
    )
    config_group = retrain_cmd.add_mutually_exclusive_group(required=True)
    config_group.add_argument("--config", help=option_help["config"])
    config_group.add_argument(
        "--like", help="an earlier bundle, whose settings and estimators are used again"
    )
    add_command(
        "promote", _promote, "make a saved model the champion", "bundle", "model"
    )
    score_cmd = add_command(
        "score", _score, "score raw rows with a bundle", "bundle", "input", "output"
    )
    score_cmd.add_argument(
        "--model", nargs="+", default=(), help="models to use instead of the champion"
    )
    score_cmd.add_argument(
        "--keep",
        nargs="+",
        help="columns that identify a row; by default its row_id or position",
    )
    explain_cmd = add_command(
        "explain",
        _explain,
        "explain a bundle's champion on raw rows",
        "bundle",
        "input",
        "output",
    )
    explain_cmd.add_argument("--model", help=option_help["model"])
    explain_cmd.add_argument(
        "--compare",
        nargs="+",
        default=(),
        help="further models to explain and set beside it",
    )
    explain_cmd.add_argument("--config", help=option_help["config"])
    explain_cmd.add_argument(
        "--key", help="a unique column by which each row's attributions are written"
    )
    return parser
