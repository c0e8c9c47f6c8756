"""Evaluation prompts and model responses.

A model answers an evaluation prompt by echoing it and continuing; the part after
the echo is the completion.  Responses are compared question by question between
the base and the fine-tuned model.  Both joins are keyed by question id; Spark
broadcasts the question table only when adaptive execution measures it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.config import COMPLETION_CHARS, QUESTION_HEADING
from corpusmill.functions.text import char_count, extract_completion, format_eval_prompt, is_blank


def eval_prompts(questions: DataFrame, key: str = "question_id", question: str = "question") -> DataFrame:
    """One evaluation prompt per question, the question kept as stored."""
    return questions.select(key, format_eval_prompt(question).alias("prompt"))


def extract_completions(
    responses: DataFrame,
    questions: DataFrame,
    key: str = "question_id",
    response: str = "response",
    n: int = COMPLETION_CHARS,
) -> DataFrame:
    """Each distinct response row with the text generated after its echoed prompt.

    Exact repeated rows count once.  A response to an unknown question keeps a
    null completion.
    """
    prompts = eval_prompts(questions, key)
    distinct = responses.dropDuplicates()
    return distinct.join(prompts, key, "left").select(
        key, "model", "sample_no", "generated_at", extract_completion(response, "prompt", n).alias("completion")
    )


def compare_responses(
    responses: DataFrame,
    questions: DataFrame,
    key: str = "question_id",
    sample: str = "sample_no",
    before: str = "base",
    after: str = "tuned",
    n: int = COMPLETION_CHARS,
) -> DataFrame:
    """Base and tuned completions side by side per (question, sample).

    Exact repeats count once; when a (question, model, sample) still has several
    rows the latest ``generated_at`` wins (ties broken by the response text, so
    reruns agree).  Responses to unknown questions are left out.
    """
    latest = (
        responses.dropDuplicates()
        .filter(F.col("model").isin(before, after))
        .groupBy(key, "model", sample)
        .agg(F.max(F.struct("generated_at", "response")).alias("_latest"))
        .select(key, "model", sample, F.col("_latest.response").alias("response"))
    )
    prompts = eval_prompts(questions, key)
    completion = extract_completion("response", "prompt", n)
    return (
        latest.join(prompts, key, "inner")
        .groupBy(key, sample)
        .agg(
            F.any_value("prompt").alias("prompt"),
            F.max(F.when(F.col("model") == F.lit(before), completion)).alias("base_completion"),
            F.max(F.when(F.col("model") == F.lit(after), completion)).alias("tuned_completion"),
        )
    )


def evaluation_report(responses: DataFrame, questions: DataFrame, key: str = "question_id", category: str = "category") -> DataFrame:
    """How the answers of each model look per question category.

    Counts distinct questions, responses, ``blank`` completions (null, empty or white
    space) and ``run_on`` ones, which go on to ask a further question, and averages the
    completions' code points.  Exact repeats count once; responses to unknown questions
    are left out.  Responses are first summed up per question, where the join has
    already brought them together, so texts never travel to a category's task.
    """
    asked = questions.select(key, category, format_eval_prompt("question").alias("prompt"))
    answered = responses.dropDuplicates().join(asked, key)
    completion = extract_completion("response", "prompt", 2**31 - 1)
    answers = answered.select(key, category, "model", completion.alias("completion"))
    per_question = answers.groupBy(key, category, "model").agg(
        F.count("*").alias("responses"),
        F.count_if(is_blank("completion", "unicode")).alias("blank"),
        F.count_if(F.contains("completion", F.lit(QUESTION_HEADING))).alias("run_on"),
        F.count("completion").alias("completions"),
        F.sum(char_count("completion")).alias("chars"),
    )
    return per_question.groupBy(category, "model").agg(
        F.count("*").alias("questions"),
        *[F.sum(c).alias(c) for c in ("responses", "blank", "run_on")],
        F.try_divide(F.sum("chars"), F.sum("completions")).alias("mean_chars"),
    )
