"""Prompt templates for chat models. Placeholders in braces are filled from columns."""

CONTEXT_HEADING = "\n\nContext:\n"
QUESTION_HEADING = "\n\nQuestion: "
PASSAGE_SEPARATOR = "\n\n---\n\n"
ANSWER_INSTRUCTION = (
    "The passages below come from reports on finished development projects. Base your answer only on this "
    "context, and cite the project ids of the passages you rely on. If the context is not enough to answer, "
    "say so instead of guessing."
)
ANSWER_TEMPLATE = (
    ANSWER_INSTRUCTION + CONTEXT_HEADING + "{context}" + QUESTION_HEADING + "{question}"
)

# Field labels for an evaluation case in the judge prompt.
CASE_QUESTION = "Question: "
CASE_REFERENCE = "\nReference answer (ground truth): "
CASE_ANSWER = "\nSystem answer: "
CASE_TEMPLATE = (
    CASE_QUESTION
    + "{question}"
    + CASE_REFERENCE
    + "{reference}"
    + CASE_ANSWER
    + "{answer}"
)

JUDGE_PROMPT_PREFIX = "Grade one answer that a search assistant gave about development project reports.\n\n"
JUDGE_PROMPT_SUFFIX = (
    '\n\nReply with only a JSON object and nothing else. Give it the members "relevance" (how squarely the '
    'answer meets what was asked) and "correctness" (how fully it agrees with the ground truth), each an '
    'integer from 1 to 5 with 5 as the best, and "rationale", one sentence that explains both grades.'
)
