"""Run a study, the demo, a merge or a single job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from cohortlab import plans
from cohortlab.errors import InputError, SettingsError
from cohortlab.plans.datasets import merge_delivery
from cohortlab.runtime.session import build_session
from cohortlab.settings import (
    DEFAULT_SEED,
    PROJECT_PREFIX,
    CohortSettings,
    FeatureSet,
    ForestSettings,
    NetworkSettings,
    PreparationSettings,
    SplitSettings,
    StudySettings,
)
from cohortlab.sources.demo import demo_dataset
from cohortlab.sources.inputs import StudyInputs
from cohortlab.sources.reports import Reports
from cohortlab.sources.type_catalog import read_type_catalog, standard_codes
from cohortlab.study.runner import analyse, run_study

OPTIONAL_STAGES = ("l1", "forest", "network", "feature-sets")


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cohortlab").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        options.run(build_session(), options).show(truncate=40)
    except (InputError, SettingsError) as error:
        print(f"cohortlab: {error}", file=sys.stderr)
        return 2
    return 0


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``cohortlab.plans``, keyed by name.

    A job is a public function that takes ``data_dir`` and returns a DataFrame.
    """
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = (importlib.import_module(info.name) for info in module_infos)
    return dict(
        member for module in modules for member in inspect.getmembers(module, _is_job)
    )


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__.startswith(plans.__name__)
        and not member.__name__.startswith("_")
        and "data_dir" in member.__annotations__
        and member.__annotations__["return"] == "DataFrame"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log every report and epoch"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    analysis = _build_analysis_parser()
    inputs = _build_input_parser()
    study = subparsers.add_parser(
        "study", parents=[inputs, analysis], help="run the whole study"
    )
    study.add_argument("--cache", help="folder for the cohort matrix")
    study.add_argument("--rebuild", action="store_true", help="ignore a cached matrix")
    study.set_defaults(run=_run_study)

    merge = subparsers.add_parser(
        "merge", parents=[inputs], help="add files to a stored matrix"
    )
    merge.add_argument("--store", required=True, help="folder of the growing matrix")
    merge.set_defaults(run=_run_merge)

    demo = subparsers.add_parser(
        "demo", parents=[analysis], help="run the study on invented data"
    )
    demo.add_argument("--classes", type=int, default=20)
    demo.add_argument("--samples-per-class", type=int, default=80)
    demo.add_argument("--genes", type=int, default=1500)
    demo.set_defaults(run=_run_demo)

    job = subparsers.add_parser(
        "job", help="run one job and store its table as Parquet"
    )
    job.add_argument("name", choices=discover_jobs(), metavar="name")
    job.add_argument("--data", required=True, help="folder of Parquet tables")
    job.add_argument(
        "--output", required=True, help="folder for the result, reports and state"
    )
    job.set_defaults(run=_run_job)

    subparsers.add_parser("list", help="list the jobs")
    return parser


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--expression", required=True, help="TSV files, or Parquet lines"
    )
    parser.add_argument(
        "--gene-column", help="the column of gene ids, if not the first"
    )
    parser.add_argument("--clinical", required=True, help="Parquet, CSV, TSV or XLSX")
    parser.add_argument(
        "--cancer-types", help="Parquet table of full names and presets"
    )
    type_filter = parser.add_mutually_exclusive_group()
    type_filter.add_argument("--preset", help="keep the types of this preset")
    type_filter.add_argument("--types", nargs="+", help="keep these types")
    parser.add_argument(
        "--top-types",
        type=_limit,
        default=argparse.SUPPRESS,
        metavar="N|all",
        help="keep the largest types: by default 20, or all that were named",
    )
    parser.add_argument("--max-per-class", type=_limit, metavar="N|all")
    parser.add_argument(
        "--all-sample-types", action="store_true", help="not only primaries"
    )
    parser.add_argument("--project-prefix", default=PROJECT_PREFIX)
    return parser


def _build_analysis_parser() -> argparse.ArgumentParser:
    defaults = StudySettings()
    prep_defaults = PreparationSettings()
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output", required=True, help="folder for the reports")
    parser.add_argument("--test-size", type=float, default=defaults.split.test_fraction)
    parser.add_argument(
        "--max-missing", type=float, default=prep_defaults.max_missing_fraction
    )
    parser.add_argument(
        "--top-genes", type=_limit, default=prep_defaults.top_n_genes, metavar="N|all"
    )
    parser.add_argument(
        "--gene-sets",
        nargs="+",
        type=_gene_set,
        default=defaults.feature_sets,
        metavar="NAME=N|all",
    )
    parser.add_argument(
        "--map-method", default=defaults.map_method, help="pca, tsne or umap"
    )
    parser.add_argument("--skip", nargs="+", default=[], choices=OPTIONAL_STAGES)
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for title, settings_cls in (
        ("forest", ForestSettings),
        ("network", NetworkSettings),
    ):
        group = parser.add_argument_group(title)
        for field in fields(settings_cls):
            option = f"--{field.name.replace('_', '-')}"
            group.add_argument(option, type=type(field.default), default=field.default)
    return parser


def _limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _gene_set(text: str) -> FeatureSet:
    name, _, size = text.rpartition("=")
    return FeatureSet(name or f"{size} genes", _limit(size))


def _build_study_inputs(options: argparse.Namespace) -> StudyInputs:
    paths = options.expression, options.clinical, options.cancer_types
    return StudyInputs(*paths, options.gene_column)


def _build_cohort_settings(options: argparse.Namespace) -> CohortSettings:
    return CohortSettings(
        cancer_types=options.preset or options.types,
        primary_only=not options.all_sample_types,
        n_top_types=getattr(options, "top_types", "auto"),
        max_per_class=options.max_per_class,
        seed=getattr(options, "seed", DEFAULT_SEED),
        project_prefix=options.project_prefix,
    )


def _build_study_settings(
    options: argparse.Namespace, cohort: CohortSettings
) -> StudySettings:
    forest, network = (
        settings_cls(*(getattr(options, field.name) for field in fields(settings_cls)))
        for settings_cls in (ForestSettings, NetworkSettings)
    )
    return StudySettings(
        cohort=cohort,
        preparation=PreparationSettings(
            options.max_missing, top_n_genes=options.top_genes
        ),
        split=SplitSettings(options.test_size, seed=options.seed),
        forest=forest,
        network=network,
        feature_sets=options.gene_sets,
        map_method=options.map_method,
        seed=options.seed,
        **{f"run_{stage.replace('-', '_')}": False for stage in options.skip},
    )


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = _build_study_inputs(options)
    settings = _build_study_settings(options, _build_cohort_settings(options))
    return run_study(
        spark, inputs, options.output, settings, options.cache, options.rebuild
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    changes_df = merge_delivery(
        spark,
        _build_study_inputs(options),
        options.store,
        _build_cohort_settings(options),
    )
    return changes_df.groupBy("outcome").count()


def _run_demo(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = _build_study_settings(options, CohortSettings())
    sizes = (options.classes, options.samples_per_class, options.genes)
    dataset = demo_dataset(spark, *sizes, standard_codes(), options.seed)
    return analyse(
        dataset, read_type_catalog(spark), Reports(spark, options.output), settings
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.name]
    writer = Reports(spark, options.output)
    dir_args = {
        "output_dir": options.output,
        "cache_dir": f"{options.output}/cache",
        "store_dir": f"{options.output}/store",
        "state_dir": f"{options.output}/state/{options.name}",
    }
    job_kwargs = {
        name: path for name, path in dir_args.items() if name in job.__annotations__
    }
    writer.write_table(f"{options.name}_result", job(spark, options.data, **job_kwargs))
    return spark.read.parquet(writer.path(f"{options.name}_result"))
