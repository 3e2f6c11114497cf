"""Commands that run a streaming job on a feed."""

import math
from argparse import ArgumentParser, Namespace
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedtide.cli.options import (
    add_word_list_arguments,
    write_or_show,
    load_lexicon,
    positive_int,
    get_docstring_summary,
)
from feedtide.session import build_session
from feedtide.sources.raw_lines import extract_posts
from feedtide.sources.schemas import SCHEMAS
from feedtide.sources.streams import read_stream
from feedtide.sources.tables import read_table
from feedtide.sources.topics import read_topic
from feedtide.sources.word_lists import keywords_as_track
from feedtide.storage import Location
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.programs import (
    capture,
    clocked,
    monitor,
    publish,
    scores,
    shared,
    trending,
)
from feedtide.streaming.signals import (
    floods,
    hashtags,
    live_scores,
    moods,
    replies,
    writing_time,
)
from feedtide.streaming.supervision import supervise
from feedtide.streaming.upkeep import (
    archive,
    ingest,
    profiles,
    raw_counts,
    redeliveries,
    routing,
)


@dataclass(frozen=True)
class JobCommand:
    """A streaming job class and the constructor arguments it takes from the command line."""

    job: type[StreamJob]
    inputs: tuple[str, ...] = ()
    #: Default track, for jobs that follow a single track.
    track: str | None = None
    #: Name of the source table whose rows the job consumes.
    feed: str = "posts"

    def add_options(self, parser: ArgumentParser) -> None:
        self._add_feed_options(parser)
        self._add_run_options(parser)
        if "lexicon" in self.inputs:
            add_word_list_arguments(parser)
        if "terms" in self.inputs:
            terms_group = parser.add_mutually_exclusive_group(required=True)
            terms_group.add_argument(
                "--terms", metavar="PATH", help="table of track_name and term"
            )
            if self.track is not None:
                terms_group.add_argument(
                    "--keywords", nargs="+", metavar="TERM", help="terms to follow"
                )
                parser.add_argument(
                    "--track", default=self.track, help="default: %(default)s"
                )
        if "notices" in self.inputs:
            parser.add_argument(
                "--notices", required=True, help="folder of delete notices"
            )
        if "edits" in self.inputs:
            parser.add_argument(
                "--edits", required=True, help="table of edits to the word lists"
            )
        if "programs" in self.inputs:
            parser.add_argument(
                "--programs",
                nargs="+",
                choices=shared.PROGRAMS,
                default=shared.PROGRAMS,
            )

    def _add_feed_options(self, parser: ArgumentParser) -> None:
        group = parser.add_argument_group("feed")
        group.add_argument(
            "--feed", required=True, help="folder or file, or a topic on --brokers"
        )
        group.add_argument(
            "--format", choices=("parquet", "json", "orc"), default="parquet"
        )
        group.add_argument("--brokers", help="Kafka servers; the topic holds raw lines")
        if self.feed == "posts":
            group.add_argument(
                "--raw-lines", action="store_true", help="the files hold raw lines"
            )
        else:
            parser.set_defaults(raw_lines=True)

    def _add_run_options(self, parser: ArgumentParser) -> None:
        group = parser.add_argument_group("run")
        group.add_argument(
            "--output", required=True, help="folder for the job's outputs"
        )
        group.add_argument(
            "--checkpoint", required=True, help="folder from which the job resumes"
        )
        group.add_argument(
            "--interval",
            type=positive_int,
            default=self.job.interval,
            help="seconds between batches (default: %(default)s)",
        )
        group.add_argument(
            "--mode",
            choices=("live", "catch-up", "finish", "read"),
            default="live",
            help="follow the feed (default), work off what has arrived, do that for a feed that "
            "has ended and put out the open windows too, or only show the job's current result",
        )
        group.add_argument(
            "--stop-after",
            type=float,
            default=math.inf,
            metavar="SECONDS",
            help="end a live run",
        )
        group.add_argument(
            "--result", metavar="PATH", help="afterwards, save the result as a table"
        )

    def run(self, args: Namespace) -> None:
        spark = build_session()
        folders = JobFolders.at(spark, args.output, args.checkpoint)
        job = self.job(folders, **self._arguments(spark, args))
        if args.mode == "live":
            supervise(
                job.start(self._read_feed(spark, args), args.interval), args.stop_after
            )
        elif args.mode == "catch-up":
            job.catch_up(self._read_feed(spark, args))
        elif args.mode == "finish":
            job.finish(self._read_feed(spark, args))
        if args.mode == "read" or args.result is not None:
            write_or_show(job.result(), args.result)

    def _arguments(self, spark: SparkSession, args: Namespace) -> dict[str, object]:
        loaders = {
            "lexicon": lambda: load_lexicon(spark, args),
            "terms": lambda: _read_terms(spark, args),
            "notices": lambda: read_stream(
                spark, args.notices, SCHEMAS["delete_notices"]
            ),
            "edits": lambda: Location(spark, args.edits),
            "programs": lambda: args.programs,
            "batch_seconds": lambda: args.interval,
        }
        job_kwargs = {name: loaders[name]() for name in self.inputs}
        return job_kwargs if self.track is None else job_kwargs | {"track": args.track}

    def _read_feed(self, spark: SparkSession, args: Namespace) -> DataFrame:
        if args.brokers is not None:
            lines = read_topic(spark, args.brokers, args.feed)
        elif args.raw_lines:
            lines = read_stream(spark, args.feed, SCHEMAS["feed_lines"], args.format)
        else:
            return read_stream(spark, args.feed, SCHEMAS["posts"], args.format)
        return extract_posts(lines) if self.feed == "posts" else lines


COMMANDS = {
    "monitor": JobCommand(monitor.MonitorJob, ("terms", "lexicon"), monitor.TRACK),
    "trending": JobCommand(trending.TrendingJob, ("terms",), trending.TRACK),
    "scores": JobCommand(
        scores.TrackedScoresJob, ("terms", "lexicon", "batch_seconds"), scores.TRACK
    ),
    "console": JobCommand(scores.ConsoleScoresJob, ("lexicon", "batch_seconds")),
    "capture": JobCommand(
        capture.CaptureJob, ("terms", "batch_seconds"), capture.TRACK
    ),
    "shared": JobCommand(shared.SharedFeedJob, ("terms", "lexicon", "programs")),
    "clocked": JobCommand(clocked.ClockedWindowsJob, ("terms", "lexicon")),
    "gapped-hashtags": JobCommand(capture.GappedHashtagsJob, ("terms",), capture.TRACK),
    "publish": JobCommand(publish.PublishJob, ("terms",), monitor.TRACK),
    "ingest": JobCommand(ingest.IngestJob, feed="feed_lines"),
    "raw-counts": JobCommand(raw_counts.RawFeedCountsJob, feed="feed_lines"),
    "route": JobCommand(routing.RoutingJob, ("terms",)),
    "drop-redeliveries": JobCommand(redeliveries.RedeliveryFilterJob),
    "archive": JobCommand(archive.ArchiveJob),
    "withdrawals": JobCommand(archive.WithdrawalsJob, ("notices",)),
    "profiles": JobCommand(profiles.ProfilesJob),
    "late-sentiment": JobCommand(writing_time.LateSentimentJob, ("lexicon",)),
    "closed-trends": JobCommand(writing_time.ClosedTrendsJob),
    "hashtag-totals": JobCommand(hashtags.HashtagTotalsJob),
    "hashtag-waves": JobCommand(hashtags.HashtagSessionsJob),
    "heavy-hashtags": JobCommand(hashtags.HashtagHeavyHittersJob),
    "live-scores": JobCommand(live_scores.LiveScoresJob, ("lexicon", "edits")),
    "reply-pairs": JobCommand(replies.ReplyPairsJob, ("lexicon",)),
    "flood-alerts": JobCommand(floods.FloodAlertsJob),
    "mood-alarms": JobCommand(moods.SentimentAlarmsJob, ("terms", "lexicon")),
}


def add_commands(subparsers) -> None:
    """Add a subparser for each streaming job."""
    for name, command in COMMANDS.items():
        summary = get_docstring_summary(command.job)
        parser = subparsers.add_parser(name, help=summary, description=summary)
        command.add_options(parser)
        parser.set_defaults(run=command.run)


def _read_terms(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.terms is None:
        return keywords_as_track(spark, args.keywords, args.track)
    return read_table(spark, "track_terms", args.terms)
