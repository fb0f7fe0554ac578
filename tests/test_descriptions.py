"""Tests for generated description content and failure recovery. All chat responses are mocked."""

import json
import threading
import time
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import create_df, collect_sorted
from vocalog import vocabulary
from vocalog.models.generators import create_endpoint_generation
from vocalog.operators import checkpoints, descriptions, generation, prompts, speakers
from vocalog.operators.captions import RuleBasedWriter
from vocalog.operators.generation import GenerationConfig, SamplingParams
from vocalog.operators.prompts import PromptSettings
from vocalog.plans import describe
from vocalog.queries import describing, describing_sql
from vocalog.sources.outputs import get_latest_run
from vocalog.sources.tables import read_settings, read_table

GENDER_ONLY_SETTINGS = PromptSettings(templates={"prompt_new.txt": "Say [gender]"})
VERDICTS = (vocabulary.POOR_QUALITY_LABEL, vocabulary.GOOD_QUALITY_LABEL)


@pytest.fixture(params=["tables", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tagged(spark):
    rows = [
        (i, ["train", "dev"][i % 2], f"g{i // 2}" if i else None) for i in range(41)
    ]
    return create_df(spark, "utt_id long, split string, gender string", rows)


def make_echo_generator(request_counter, failing_on=None, **options):
    """Return a config for a stub generator that counts requests and echoes each prompt in uppercase."""

    def generate(requests):
        texts = [request.messages[0]["content"] for request in requests]
        if failing_on in texts:
            raise ConnectionError("the model is gone")
        request_counter.add(len(texts))
        return [text.upper() for text in texts]

    return GenerationConfig(
        lambda: generate, retry_delay_seconds=0, **{"name": "shouting"} | options
    )


def assert_deterministic_columns_match(result_df, folder, sql):
    deterministic_df = result_df.drop("text_description")
    assert_tables_equal(
        deterministic_df, run_sql(folder, sql).select(deterministic_df.columns)
    )


def test_description_contains_exactly_the_expected_keywords(spark, folder):
    described_df = describing.describe_utterances(spark, folder)
    assert_deterministic_columns_match(
        described_df, folder, describing_sql.PROMPTS_WITH_VERDICTS
    )
    text_by_id = dict(collect_sorted(described_df, "utt_id", "text_description"))
    text_by_prompt = {}
    all_labels = {
        label
        for labels in read_settings(spark, folder).scheme("v2").labels.values()
        for label in labels
    }
    for row in run_sql(folder, describing_sql.PROMPTS_WITH_VERDICTS).to_pylist():
        text = text_by_id[row["utt_id"]]
        assert (text is None) == (row["prompt"] is None)
        assert text_by_prompt.setdefault(row["prompt"], text) == text
        if text:
            keywords = {
                row[name]
                for name in prompts.PLACEHOLDERS
                if f"[{name}]" in row["content"]
            } | {row["verdict"] or ""}
            assert all(keyword in text for keyword in keywords)
            assert not any(
                unexpected in text
                for unexpected in {*all_labels, *VERDICTS, row["prompt"]} - keywords
            )


def test_speaker_file_descriptions_include_speaker_name(spark, folder):
    described_df = describing.describe_speaker_files(spark, folder)
    assert_deterministic_columns_match(
        described_df, folder, describing_sql.SPEAKER_FILE_PROMPTS
    )
    for name, prompt, text in collect_sorted(
        described_df, "speaker_name", "prompt", "text_description"
    ):
        assert text is None if prompt is None else name in text and prompt not in text


def test_generates_descriptions_from_raw_clips(spark, folder):
    described_df = describing.raw_clips_to_descriptions(spark, folder)
    assert_deterministic_columns_match(
        described_df, folder, describing_sql.RAW_CLIP_PROMPTS
    )
    for prompt, text in collect_sorted(described_df, "prompt", "text_description"):
        assert text is None if prompt is None else text and prompt not in text


def test_describes_corpora_and_preserves_audio(spark, folder):
    described_df = describing.describe_corpora_from_scratch(spark, folder)
    assert_deterministic_columns_match(
        described_df, folder, describing_sql.DESCRIBED_CORPORA
    )
    text_by_id = dict(collect_sorted(described_df, "clip_id", "text_description"))
    for row in run_sql(folder, describing_sql.DESCRIBED_CORPORA).to_pylist():
        text = text_by_id[row["clip_id"]]
        assert (text is None) == (row["prompt"] is None)
        assert text is None or all(
            (row[name] or "") in text for name in ("verdict", "speaker_name")
        )


def test_speaker_shard_descriptions_are_sampled_per_row(spark, folder):
    described_df = describing.speaker_shards_to_descriptions(spark, folder)
    texts_by_prompt = defaultdict(list)
    assert_deterministic_columns_match(
        described_df, folder, describing_sql.RELABELLED_SPEAKER_PROMPTS
    )
    for name, prompt, text in collect_sorted(
        described_df, "speaker_name", "prompt", "text_description"
    ):
        assert text is None if prompt is None else name in text and prompt not in text
        texts_by_prompt[prompt].append(text)
    has_variation = [
        len(set(texts)) > 1
        for prompt, texts in texts_by_prompt.items()
        if prompt and len(texts) >= 5
    ]
    assert 2 * sum(has_variation) >= len(has_variation)


@pytest.mark.parametrize(
    ("rules", "vary_by", "n_texts"),
    [
        (RuleBasedWriter(), None, 1),
        (RuleBasedWriter(0), "id", 1),
        (RuleBasedWriter(), "id", 3),
    ],
)
def test_rule_based_writer_is_a_projection_with_opt_in_sampling(
    spark, capsys, rules, vary_by, n_texts
):
    df = spark.range(100).withColumn("gender", lit("male"))
    described_df = descriptions.describe(
        df, GENDER_ONLY_SETTINGS, rules, "unused", vary_by=vary_by
    )
    texts = set(collect_sorted(described_df, "text_description"))
    assert len(texts) == n_texts and ("The male speaker is talking.",) in texts
    described_df.explain()
    assert not {"Exchange", "MapInArrow", "ArrowEvalPython"} & set(
        capsys.readouterr().out.split()
    )


def test_only_new_templates_include_quality_verdicts():
    for name, template in prompts.DEFAULT_TEMPLATES.items():
        assert all(
            (verdict in template) == name.startswith("prompt_new")
            for verdict in VERDICTS
        )


def test_resume_populates_description_for_every_row(spark, folder):
    resumed_df = describing.resume_from_checkpoints(spark, folder)
    assert_deterministic_columns_match(
        resumed_df, folder, describing_sql.RESTORED_TEXTS
    )
    for restored_text, text in collect_sorted(
        resumed_df, "restored_text", "text_description"
    ):
        assert text if restored_text is None else text == restored_text


def test_resume_skips_generation_for_restored_rows(spark, tagged, output):
    df = tagged.filter("utt_id < 8 AND split = 'train'").selectExpr(
        "*", "'s' AS shard", "int(utt_id / 2) AS row_no"
    )
    checkpoint_files = [
        ("s", "checkpoint-1.json", '["a", "b"]'),
        ("s", "checkpoint-2.json", '["a", "b", "c'),
    ]
    checkpoint_files = create_df(
        spark, "shard string, file_name string, content string", checkpoint_files
    )
    request_counter = spark.sparkContext.accumulator(0)
    for _ in range(2):
        describe.resume_descriptions(
            df,
            checkpoint_files,
            GENDER_ONLY_SETTINGS,
            output,
            make_echo_generator(request_counter, failing_on="Say g1"),
        )
    run = get_latest_run(spark, output)
    assert collect_sorted(run.read(), "row_no", "text_description") == [
        (0, "a"),
        (1, "b"),
        (2, "SAY G2"),
        (3, "SAY G3"),
    ]
    assert request_counter.value == 2
    assert collect_sorted(run.report("damaged_checkpoints"), "step") == [(2,)]
    assert collect_sorted(run.read("latest_steps")) == [("s", 1, 4, 4)]


def test_interrupted_run_reports_only_checkpointed_steps(spark, output):
    df = spark.range(200).selectExpr(
        "if(id < 100, 'a', 'b') AS shard", "int(id % 100) AS row_no", "id AS gender"
    )
    checkpoint = "b", "checkpoint-2.json", json.dumps(["old"] * 64)
    checkpoint_files = create_df(
        spark, "shard string, file_name string, content string", [checkpoint]
    )
    config = make_echo_generator(
        spark.sparkContext.accumulator(0), failing_on="Say 199", batch_size=100
    )
    with pytest.raises(PySparkException, match="the model is gone"):
        describe.resume_descriptions(
            df, checkpoint_files, GENDER_ONLY_SETTINGS, output, config
        )
    steps_df = describe.saved_steps(
        df, checkpoint_files, GENDER_ONLY_SETTINGS, output, config
    )
    assert collect_sorted(steps_df, "shard", "step", "n_texts") == [
        ("a", 4, 100),
        ("b", 2, 64),
    ]


@pytest.mark.parametrize(
    ("limit", "kept"),
    [(2, [12, 13]), (0, [9, 10, 10, 11, 12, 13]), (None, [9, 10, 10, 11, 12, 13])],
)
def test_checkpoint_retention_limit(spark, odd, limit, kept):
    rotation_df = checkpoints.plan_rotation(
        read_table(spark, odd, "checkpoint_files"), limit
    )
    assert collect_sorted(
        rotation_df.filter("keep AND shard = 'big.parquet'"), "step"
    ) == list(zip(kept))


def test_interrupted_run_reuses_saved_responses_with_default_settings(spark, output):
    tagged_df = spark.range(6000).selectExpr(
        "id AS utt_id", "if(id % 3 = 0, 'dev', 'train') AS split", "id AS gender"
    )

    def load_failing_generator():
        seen_requests = []

        def generate(requests):
            seen_requests.extend(requests)
            if len(seen_requests) > 640:
                raise ConnectionError("the model is gone")
            return [request.messages[0]["content"].upper() for request in requests]

        return generate

    with pytest.raises(PySparkException, match="the model is gone"):
        describe.describe_corpus(
            tagged_df,
            GENDER_ONLY_SETTINGS,
            output,
            GenerationConfig(load_failing_generator, "shouting", retry_delay_seconds=0),
        )
    while spark.sparkContext.statusTracker().getActiveStageIds():
        time.sleep(0.1)
    n_saved = generation.read_saved_responses(spark, f"{output}/progress").count()
    assert n_saved > 600 and get_latest_run(spark, output) is None

    request_counter = spark.sparkContext.accumulator(0)
    described_df = describe.describe_corpus(
        tagged_df, GENDER_ONLY_SETTINGS, output, make_echo_generator(request_counter)
    )
    assert 0 < request_counter.value <= 6000 - n_saved
    assert collect_sorted(described_df) == [
        (*row, f"SAY {row[2]}") for row in collect_sorted(tagged_df)
    ]
    assert {path.name for path in Path(output).glob("progress/*/split=*")} == {
        "split=dev",
        "split=train",
    }


def test_task_checkpoints_at_interval_and_retry_skips_saved_batches(spark, tmp_path):
    rows = [
        {
            "request_key": bytes([k]),
            "messages": [{"content": f"{k}"}],
            "keywords": {"a": "b"},
        }
        for k in range(10)
    ]
    request_counter = spark.sparkContext.accumulator(0)

    def run_task(failing_on):
        config = make_echo_generator(
            request_counter, failing_on, batch_size=2, save_every=2
        )
        return list(
            generation._generate_and_save(
                config, f"file:{tmp_path}", [], [pa.RecordBatch.from_pylist(rows)]
            )
        )

    with pytest.raises(RuntimeError):
        run_task("7")
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "00.parquet",
        "04.parquet",
    ]
    run_task(None)
    assert (
        request_counter.value
        == generation.read_saved_responses(spark, str(tmp_path)).count()
        == 10
    )


def test_saved_responses_are_reused_unless_overwritten_or_prompt_or_generator_changed(
    spark, tagged, output
):
    def run_and_count_requests(settings, overwrite=False, **options):
        request_counter = spark.sparkContext.accumulator(0)
        describe.describe_corpus(
            tagged,
            settings,
            output,
            make_echo_generator(request_counter, **options),
            overwrite=overwrite,
        )
        return request_counter.value

    assert [
        run_and_count_requests(GENDER_ONLY_SETTINGS),
        run_and_count_requests(GENDER_ONLY_SETTINGS),
        run_and_count_requests(GENDER_ONLY_SETTINGS, True),
    ] == [40, 0, 40]
    assert (
        run_and_count_requests(
            PromptSettings(templates={"prompt_new.txt": "Name [gender]"})
        )
        == 40
    )
    assert (
        run_and_count_requests(GENDER_ONLY_SETTINGS, name="another")
        == run_and_count_requests(GENDER_ONLY_SETTINGS, sampling=SamplingParams(0))
        == 40
    )


@pytest.mark.parametrize(("vary_by", "n_requests"), [(None, 2), ("utt_id", 41)])
def test_deduplicates_prompts_per_split_unless_vary_by_is_set(
    spark, tagged, output, vary_by, n_requests
):
    request_counter = spark.sparkContext.accumulator(0)
    same_prompt_df = tagged.withColumn("gender", lit("x"))
    describe.describe_corpus(
        same_prompt_df,
        GENDER_ONLY_SETTINGS,
        output,
        make_echo_generator(request_counter),
        vary_by=vary_by,
    )
    assert request_counter.value == n_requests


@pytest.mark.parametrize("n_failures", [4, 5])
def test_failing_request_is_attempted_up_to_five_times(tagged, output, n_failures):
    def load_flaky_generator():
        responses = iter([[None]] * n_failures + [["at last"]])
        return lambda requests: next(responses)

    def run():
        config = GenerationConfig(
            load_flaky_generator, "shouting", retry_delay_seconds=0
        )
        return describe.describe_corpus(
            tagged.filter("utt_id = 1"), GENDER_ONLY_SETTINGS, output, config
        )

    if n_failures < 5:
        assert run().first().text_description == "at last"
    else:
        with pytest.raises(PySparkException, match="failed 5 times"):
            run()


def test_sends_chat_requests_to_endpoints_with_bounded_concurrency(tagged, output):
    in_flight = set()

    def post(url, body):
        if url == "dead":
            raise ConnectionError(url)
        in_flight.add(threading.get_ident())
        time.sleep(0.02)
        response = f"{len(in_flight)}|{body}"
        in_flight.remove(threading.get_ident())
        return {"choices": [{"message": {"content": response}}]}

    config = create_endpoint_generation(
        ["dead", "alive"], "m", max_parallel_requests=3, post=post
    )
    described_df = describe.describe_corpus(
        tagged, GENDER_ONLY_SETTINGS, output, replace(config, retry_delay_seconds=0)
    ).dropna()
    for prompt, text in collect_sorted(
        prompts.with_prompts(described_df, GENDER_ONLY_SETTINGS),
        "prompt",
        "text_description",
    ):
        n_in_flight, body = text.split("|")
        messages = [{"role": "user", "content": prompt}]
        assert int(n_in_flight) <= 3
        assert body == str(
            {"model": "m", "messages": messages, "temperature": 0.6, "max_tokens": 256}
        )
    assert (config.chunk_rows, config.threads * config.max_tasks) == (1000, 3)


def test_writes_prompts_as_chat_messages(spark, tagged, output):
    describe.write_prompts(tagged.filter("utt_id < 2"), GENDER_ONLY_SETTINGS, output)
    (chat,) = get_latest_run(spark, output).read().toArrow().to_pylist()
    assert chat == {"utt_id": 1, "messages": [{"role": "user", "content": "Say g0"}]}


@pytest.mark.parametrize(
    "conflict",
    [
        {"single_speaker": True},
        {"speaker_name": "A"},
        {"single_speaker": True, "speaker_name": "A", "speaker_names": {}},
    ],
)
def test_rejects_conflicting_speaker_name_settings(conflict):
    with pytest.raises(ValueError):
        PromptSettings(**conflict)


@pytest.mark.parametrize(
    ("settings", "absent"),
    [
        (
            PromptSettings(),
            ["pitch", "reverberation", "sdr_noise", "speaking_rate", "speech_monotony"],
        ),
        (
            PromptSettings(True, {}, True, "A"),
            ["noise", "reverberation", "speaking_rate", "speech_monotony"],
        ),
    ],
)
def test_error_lists_missing_columns(tagged, settings, absent):
    with pytest.raises(ValueError) as exc_info:
        prompts.with_prompts(tagged, settings)
    assert str(absent) in str(exc_info.value)


def test_joins_large_speaker_name_lookup(spark):
    names = {str(i): f"name {i}" if i else "" for i in range(500)}
    df = create_df(
        spark, "utt_id long, speaker_id int", [(0, 0), (1, 499), (2, 500), (3, None)]
    )
    assert collect_sorted(speakers.with_speaker_name(df, names).dropna()) == [
        (1, 499, "name 499")
    ]
