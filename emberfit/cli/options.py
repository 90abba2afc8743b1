"""Command-line options shared by multiple commands."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable

from emberfit.models.network import INITIALIZERS, Network
from emberfit.specs import LABEL_TYPES, Spec
from emberfit.training.optimizers import OPTIMIZERS, Optimizer
from emberfit.training.recipe import LOSSES, Recipe, Schedule

PATHS_HELP = "a comma-separated list of files, folders and patterns"


def add_command(subparsers, run: Callable, **positional_help: str) -> ArgumentParser:
    """Register a subcommand using the name and docstring of ``run``, and return its parser.

    ``positional_help`` maps each positional argument's name to its help text.
    """
    parser = subparsers.add_parser(
        run.__name__.replace("_", "-"),
        help=run.__doc__,
        description=run.__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    for name, help_text in positional_help.items():
        parser.add_argument(name, help=help_text)
    parser.set_defaults(run=run)
    return parser


def add_spec_options(parser: ArgumentParser, width: int) -> None:
    """Add the dataset options used by :func:`spec_from_options`."""
    add_arg = parser.add_argument_group("dataset").add_argument
    add_arg("--width", type=int, default=width, help="number of features or sparse ids")
    add_arg(
        "--classes", type=int, default=2, help="number of classes; 0 for a regression"
    )
    add_arg(
        "--label-type",
        choices=LABEL_TYPES,
        default="int64",
        help="how labels are stored",
    )


def spec_from_options(options: Namespace, kind: type[Spec]) -> Spec:
    """Build a dataset spec from the parsed options."""
    return kind(options.width, options.classes or None, options.label_type)


def add_recipe_options(
    parser: ArgumentParser, kinds: tuple[str, ...], steps: int, kind: str = "dnn"
) -> None:
    """Add the network and schedule options used by :func:`recipe_from_options`."""
    add_arg = parser.add_argument_group("network").add_argument
    add_arg("--name", default="model", help="the model's name in the store")
    add_arg("--model", choices=kinds, default=kind, help="kind of network")
    add_arg(
        "--hidden",
        type=int,
        nargs="+",
        default=Network.hidden,
        help="widths of hidden layers",
    )
    add_arg(
        "--units", type=int, default=Network.units, help="width of a recurrent state"
    )
    add_arg(
        "--sequence-steps",
        type=int,
        default=Network.steps,
        help="steps in a recurrent row",
    )
    add_arg("--keep-probability", type=float, default=1.0, help="below 1, use dropout")
    add_arg(
        "--batch-norm",
        type=float,
        nargs="?",
        const=0.001,
        metavar="EPSILON",
        help="normalise",
    )
    add_arg(
        "--start", choices=INITIALIZERS, default=Network.start, help="how weights begin"
    )
    add_arg(
        "--raw-features", action="store_true", help="do not standardise dense features"
    )
    add_arg(
        "--feature-range",
        type=float,
        nargs=2,
        help="scale dense features by these two bounds",
    )

    add_arg = parser.add_argument_group("schedule").add_argument
    add_arg("--loss", choices=LOSSES, help="by default, the one that fits the labels")
    add_arg("--l2", type=float, default=0.0, help="penalty on the weights")
    add_arg(
        "--optimizer", choices=OPTIMIZERS, default=Optimizer.name, help="update rule"
    )
    add_arg("--rate", type=float, default=Optimizer.rate, help="learning rate")
    add_arg(
        "--decay",
        type=float,
        nargs="?",
        const=0.96,
        default=1.0,
        help="factor on the rate",
    )
    add_arg(
        "--decay-period",
        type=int,
        default=Optimizer.period,
        help="updates between decays",
    )
    add_arg(
        "--steps",
        type=int,
        default=steps,
        help="steps of training; 0 to run until stopped",
    )
    add_arg(
        "--batch-size",
        type=int,
        default=Schedule.batch_size,
        help="0 for exact gradients",
    )
    add_arg(
        "--epochs",
        type=int,
        default=Schedule.epochs,
        help="passes of a shard in each step",
    )
    add_arg(
        "--shard-rows",
        type=int,
        default=Schedule.shard_rows,
        help="rows trained on together",
    )
    add_arg(
        "--validate-every",
        type=int,
        default=10,
        help="steps per validation; 0 for none",
    )
    add_arg(
        "--checkpoint-seconds",
        type=float,
        help="checkpoint by the clock, not at validations",
    )
    add_arg(
        "--seed", type=int, default=0, help="for start weights, shuffles and dropout"
    )


def recipe_from_options(options: Namespace, spec: Spec) -> Recipe:
    """Build a training recipe, including its network and schedule, from the parsed options."""
    network = Network(
        kind=options.model,
        hidden=tuple(options.hidden),
        units=options.units,
        steps=options.sequence_steps,
        keep_probability=options.keep_probability,
        batch_norm_epsilon=options.batch_norm,
        start=options.start,
    )
    schedule = Schedule(
        optimizer=Optimizer(
            options.optimizer, options.rate, options.decay, options.decay_period
        ),
        steps=options.steps if options.steps > 0 else None,
        batch_size=options.batch_size or None,
        epochs=options.epochs,
        shard_rows=options.shard_rows,
        validate_every=options.validate_every or None,
        checkpoint_seconds=options.checkpoint_seconds,
        seed=options.seed,
    )
    scaling = not options.raw_features, options.feature_range and tuple(
        options.feature_range
    )
    return Recipe(
        options.name, spec, network, schedule, options.loss, options.l2, *scaling
    )
