"""Batch commands that process stored data and exit."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from feedtide.catalog import QUERIES
from feedtide.cli.options import (
    add_word_list_arguments,
    write_or_show,
    load_lexicon,
    positive_int,
    get_docstring_summary,
)
from feedtide.plans.feed.compaction import TARGET_FILE_BYTES, compact_capture
from feedtide.plans.hashtags.usage import write_index
from feedtide.plans.learned.reposts import train_and_predict
from feedtide.plans.learned.sentiment import train_and_label
from feedtide.plans.learned.suggestions import train_and_suggest
from feedtide.plans.learned.topics import train_and_build_timeline
from feedtide.plans.sentiment.list_upkeep import ScoreTable
from feedtide.plans.sentiment.loads import LabelCountTable
from feedtide.session import build_session
from feedtide.sinks.versioned_files import VersionedFiles
from feedtide.sources.saved_labels import read_saved_labels
from feedtide.sources.tables import Tables, read_table
from feedtide.storage import Location
from feedtide.streaming.upkeep.routing import compact_routed


def list_queries(_: Namespace) -> None:
    """List the available queries with a summary of each."""
    for name, query in QUERIES.items():
        print(f"{name:28} {get_docstring_summary(query)}")


def run_query(args: Namespace) -> None:
    """Run one query on a data directory."""
    write_or_show(QUERIES[args.name](build_session(), args.data), args.output)


def combine_word_lists(args: Namespace) -> None:
    """Combine the three word lists into one table that shows the effect of each entry."""
    write_or_show(load_lexicon(build_session(), args).entries, args.output)


def reload_labels(args: Namespace) -> None:
    """Read the monitor's saved (text,Label) files back into a table."""
    write_or_show(read_saved_labels(build_session(), args.labels), args.output)


def compact(args: Namespace) -> None:
    """Compact a capture's batch directories into a few files per hour."""
    spark = build_session()
    capture = Location(spark, args.capture)
    table = Location(spark, args.table)
    write_or_show(compact_capture(capture, table, args.target_file_bytes), output=None)


def compact_tracks(args: Namespace) -> None:
    """Compact the route job's batch directories into a few files per track and hour."""
    spark = build_session()
    compact_routed(Location(spark, args.routed), Location(spark, args.table))


def list_replaced(args: Namespace) -> None:
    """List the superseded files that earlier runs left in a stopped job's table."""
    for path in VersionedFiles(
        Location(build_session(), args.table), schema=""
    ).replaced_files():
        print(path)


def index_hashtags(args: Namespace) -> None:
    """Write an index of all hashtag occurrences, optimized for lookups."""
    spark = build_session()
    write_index(read_table(spark, "posts", args.posts), Location(spark, args.table))


def load_counts(args: Namespace) -> None:
    """Merge pending half-hourly loads into the label count table."""
    spark = build_session()
    count_table = LabelCountTable(
        Location(spark, args.table), load_lexicon(spark, args)
    )
    posts = read_table(spark, "posts", args.posts)
    for end_epoch in count_table.load(
        posts, args.through, args.max_loads, args.feed_has_ended
    ):
        print(f"loaded the arrivals up to epoch second {end_epoch}")


def rescore(args: Namespace) -> None:
    """Update a score table after word list edits, populating it first if it is new."""
    spark = build_session()
    posts = read_table(spark, "posts", args.posts)
    lexicon = load_lexicon(spark, args)
    score_table = ScoreTable(Location(spark, args.table))
    score_table.fill(posts, lexicon)
    edited_lexicon = lexicon.edited(read_table(spark, "word_edits", args.edits))
    write_or_show(score_table.rescore(posts, edited_lexicon), args.output)


def train(args: Namespace) -> None:
    """Train a model on a data directory, save it and apply it."""
    tables = Tables(build_session(), args.data)
    model_location = Location(tables.spark, args.model)
    if args.kind == "sentiment":
        result_df = train_and_label(
            tables.posts(), tables.read("post_ratings"), model_location
        )
    elif args.kind == "reposts":
        result_df = train_and_predict(tables.posts(), model_location)
    elif args.kind == "hashtags":
        result_df = train_and_suggest(tables.posts(), model_location)
    else:
        result_df = train_and_build_timeline(
            tables.posts(), tables.lexicon(), model_location
        )
    write_or_show(result_df, args.output)


def add_commands(subparsers) -> None:
    """Add a subparser for each batch command."""

    def add_command(
        name: str, handler: Callable[[Namespace], None], *path_flags: str
    ) -> ArgumentParser:
        parser = subparsers.add_parser(
            name,
            help=get_docstring_summary(handler),
            description=get_docstring_summary(handler),
        )
        parser.set_defaults(run=handler)
        for flag in path_flags:
            parser.add_argument(flag, required=True, metavar="PATH")
        return parser

    add_command("list", list_queries)
    add_command("compact-tracks", compact_tracks, "--routed", "--table")
    add_command("replaced-files", list_replaced, "--table")
    add_command("index-hashtags", index_hashtags, "--posts", "--table")
    _add_output_argument(add_command("reload-labels", reload_labels, "--labels"))

    parser = add_command("query", run_query, "--data")
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    _add_output_argument(parser)

    parser = add_command("word-lists", combine_word_lists)
    add_word_list_arguments(parser)
    _add_output_argument(parser)

    parser = add_command("compact", compact, "--capture", "--table")
    parser.add_argument(
        "--target-file-bytes", type=positive_int, default=TARGET_FILE_BYTES
    )

    parser = add_command("load-counts", load_counts, "--posts", "--table")
    add_word_list_arguments(parser)
    parser.add_argument(
        "--max-loads", type=positive_int, help="default: all outstanding loads"
    )
    parser.add_argument(
        "--through", type=int, help="epoch second up to which posts are complete"
    )
    parser.add_argument(
        "--feed-has-ended", action="store_true", help="close the last period too"
    )

    parser = add_command("rescore", rescore, "--posts", "--edits", "--table")
    add_word_list_arguments(parser)
    _add_output_argument(parser)

    parser = add_command("train", train, "--data", "--model")
    parser.add_argument("kind", choices=("sentiment", "reposts", "hashtags", "topics"))
    _add_output_argument(parser)


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="save all rows instead of showing some"
    )
