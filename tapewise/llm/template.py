"""Compile chat templates by folding constants and converting the remaining syntax tree to nested closures.

A template accesses the conversation through a single top-level loop over ``messages``. Each message has ``role`` and
``content``, and ``loop`` has ``index``, ``index0``, ``first``, ``last`` and ``length``. Variables set in a turn are
scoped to that turn, so a long conversation can be rendered in independent chunks.

Only compile-time constants are emitted verbatim. Every other value is escaped on output, after all filters, so input
text cannot inject a control string.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from tapewise.llm.template_syntax import (
    OPERATIONS,
    Apply,
    Assign,
    Conditional,
    Constant,
    Emit,
    Expression,
    For,
    Generation,
    If,
    Name,
    OneLine,
    Statement,
    TemplateError,
    as_text,
    parse,
)

MESSAGES = Name("messages")
CHAR_REFERENCE_PATTERN = re.compile(r"&#([0-9]+);")


def make_escaper(control_strings: Iterable[str]) -> Callable[[object], str]:
    """Return a function that escapes control strings by replacing their first character with ``&#code;``.

    It also escapes a partial control string at the end of a value, since subsequent output could complete it.
    ``&#`` itself is escaped too, which makes ``unescape`` the exact inverse.
    """
    controls = sorted(control_strings)
    if any(re.search(r"[&;]|^#?[0-9]*$", control) for control in controls):
        raise TemplateError(
            "A control string cannot be empty or overlap a reference such as &#60;."
        )
    reserved_tokens = [*controls, "&#"]
    prefix_patterns = {
        re.escape(token[:size]) + r"\Z"
        for token in reserved_tokens
        for size in range(1, len(token))
    }
    pattern = "|".join([*map(re.escape, reserved_tokens), *sorted(prefix_patterns)])
    default_regex, one_line_regex = (
        re.compile(f"(?={choices}).", re.S) for choices in (pattern, f"{pattern}|\n")
    )
    first_characters = {token[0] for token in reserved_tokens}

    def escape(value: object) -> str:
        text = as_text(value)
        is_one_line = isinstance(value, OneLine)
        if not is_one_line and not any(
            character in text for character in first_characters
        ):
            return text
        return (one_line_regex if is_one_line else default_regex).sub(
            lambda match: f"&#{ord(match[0])};", text
        )

    return escape


def unescape(text: str) -> str:
    """Restore the original text of an escaped value."""
    return CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def _fold_expression(
    node: Expression | None, bindings: Mapping[str, Expression]
) -> Expression | None:
    match node:
        case Name(name):
            if name not in bindings:
                raise TemplateError(f"{name} is not defined here.")
            return bindings[name]
        case Apply(operation, arguments):
            arguments = tuple(
                _fold_expression(argument, bindings) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(
                    OPERATIONS[operation](*(argument.value for argument in arguments))
                )
            return Apply(operation, arguments)
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return (
                    _fold_expression(then if test.value else otherwise, bindings)
                    or test
                )
            return Conditional(
                test,
                _fold_expression(then, bindings),
                _fold_expression(otherwise, bindings),
            )
    return node


def _is_text(node: Expression) -> bool:
    match node:
        case Constant(str()) | Apply("~", _):
            return True
        case Apply("+", arguments):
            return any(map(_is_text, arguments))
    return False


def _split_emits(value: Expression) -> Iterator[Statement]:
    """Emit concatenation operands and conditional branches separately so that constants stay unescaped."""
    match value:
        case Constant(constant):
            yield Emit(Constant(as_text(constant)))
        case Apply("~" | "+", arguments) if _is_text(value):
            for argument in arguments:
                yield from _split_emits(argument)
        case Conditional(test, then, otherwise) if then and otherwise:
            yield If(test, tuple(_split_emits(then)), tuple(_split_emits(otherwise)))
        case _:
            yield Emit(value)


def _materialize_constants(
    bindings: Mapping[str, Expression], merged: Mapping[str, Expression]
) -> tuple[Assign, ...]:
    """Return assignments for variables that are constant at the end of a branch but not after the branches merge."""
    return tuple(
        Assign(name, value) for name, value in bindings.items() if value != merged[name]
    )


def _fold_statement(
    node: Statement, bindings: dict[str, Expression], top_level: bool
) -> Iterator[Statement]:
    match node:
        case Emit(value):
            yield from _split_emits(_fold_expression(value, bindings))
        case Assign(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            if not isinstance(value, Constant):
                yield Assign(name, value)
        case Generation(body):
            yield Generation(fold(body, bindings, top_level=False))
        case For(name, items, body):
            items = (
                items
                if top_level and items == MESSAGES
                else _fold_expression(items, bindings)
            )
            yield For(
                name,
                items,
                fold(
                    body,
                    bindings | {name: Name(name), "loop": Name("loop")},
                    top_level=False,
                ),
            )
        case If(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                yield from fold(then if test.value else otherwise, bindings, top_level)
                return
            then_vars = dict(bindings)
            else_vars = dict(bindings)
            then = fold(then, then_vars, top_level=False)
            otherwise = fold(otherwise, else_vars, top_level=False)
            bindings |= {
                name: (
                    then_vars[name]
                    if then_vars.get(name) is else_vars.get(name)
                    else Name(name)
                )
                for name in then_vars | else_vars
            }
            yield If(
                test,
                then + _materialize_constants(then_vars, bindings),
                otherwise + _materialize_constants(else_vars, bindings),
            )


def fold(
    body: Sequence[Statement], bindings: dict[str, Expression], top_level: bool = True
) -> tuple[Statement, ...]:
    """Fold constants, drop dead branches and merge adjacent literals. Assignments update ``bindings`` in place."""
    folded = []
    for node in (
        result
        for statement in body
        for result in _fold_statement(statement, bindings, top_level)
    ):
        match folded[-1:], node:
            case _, Emit(Constant("")):
                pass
            case [Emit(Constant(previous_text))], Emit(Constant(text)):
                folded[-1] = Emit(Constant(previous_text + text))
            case _:
                folded.append(node)
    return tuple(folded)


class _RenderBuffer:
    """Output buffer for a conversation chunk that starts after ``skipped`` of ``total`` turns."""

    def __init__(self, messages: Sequence[Mapping], skipped: int, total: int):
        self.messages = messages
        self.skipped = skipped
        self.total = total
        self.texts, self.length, self.spans = [], 0, []
        self.muted, self.generating = skipped > 0, False

    def write(self, text: str) -> None:
        if not self.muted:
            self.texts.append(text)
            self.length += len(text)


def _compile_expression(node: Expression) -> Callable[[dict], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Apply(operation, arguments):
            function = OPERATIONS[operation]
            operands = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[operand(scope) for operand in operands])
    test, then, otherwise = (
        child and _compile_expression(child)
        for child in (node.test, node.then, node.otherwise)
    )

    def evaluate_conditional(scope: dict) -> object:
        value = test(scope)
        branch = then if value else otherwise
        return branch(scope) if branch else value

    return evaluate_conditional


Writer = Callable[[dict, _RenderBuffer], None]


def _compile_loop(node: For, body: Writer) -> Writer:
    name = node.name
    evaluate_items = _compile_expression(node.items)

    def render_loop(
        scope: dict, buffer: _RenderBuffer, values: Sequence, skipped: int, total: int
    ) -> None:
        for index, value in enumerate(values, skipped + 1):
            loop = {
                "index": index,
                "index0": index - 1,
                "first": index == 1,
                "last": index == total,
                "length": total,
            }
            body({**scope, name: value, "loop": loop}, buffer)

    def render_messages(scope: dict, buffer: _RenderBuffer) -> None:
        buffer.muted = False
        render_loop(scope, buffer, buffer.messages, buffer.skipped, buffer.total)
        buffer.muted = buffer.skipped + len(buffer.messages) < buffer.total

    def render_values(scope: dict, buffer: _RenderBuffer) -> None:
        values = evaluate_items(scope) or ()
        render_loop(scope, buffer, values, 0, len(values))

    return render_messages if node.items == MESSAGES else render_values


def _compile_generation(body: Writer) -> Writer:
    def render_generation(scope: dict, buffer: _RenderBuffer) -> None:
        start, is_nested, buffer.generating = buffer.length, buffer.generating, True
        body(scope, buffer)
        buffer.generating = is_nested
        if buffer.length > start and not is_nested:
            buffer.spans.append((start, buffer.length))

    return render_generation


def _compile_statement(
    node: Statement | tuple, escape: Callable[[object], str]
) -> Writer:
    match node:
        case Emit(Constant(text)):
            return lambda scope, buffer: buffer.write(text)
        case Emit(value):
            evaluate = _compile_expression(value)
            return lambda scope, buffer: buffer.write(escape(evaluate(scope)))
        case Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, buffer: scope.update({name: evaluate(scope)})
        case If(test, then, otherwise):
            condition = _compile_expression(test)
            then_writer = _compile_statement(then, escape)
            else_writer = _compile_statement(otherwise, escape)
            return lambda scope, buffer: (
                then_writer if condition(scope) else else_writer
            )(scope, buffer)
        case For():
            return _compile_loop(node, _compile_statement(node.body, escape))
        case Generation(body):
            return _compile_generation(_compile_statement(body, escape))
    writers = [_compile_statement(statement, escape) for statement in node]

    def render_block(scope: dict, buffer: _RenderBuffer) -> None:
        for writer in writers:
            writer(scope, buffer)

    return render_block


class Template:
    """A compiled template. ``constants`` are its predefined variables; ``control_strings`` are escaped in values."""

    def __init__(
        self, source: str, control_strings: Iterable[str] = (), **constants: object
    ):
        if MESSAGES.name in constants:
            raise TemplateError("The name messages is kept for the conversation.")
        try:
            self.tree = fold(
                parse(source),
                {name: Constant(value) for name, value in constants.items()},
            )
        except (TypeError, ArithmeticError, RecursionError) as error:
            raise TemplateError(f"The template cannot be compiled: {error}") from error
        if (
            sum(isinstance(node, For) and node.items == MESSAGES for node in self.tree)
            != 1
        ):
            raise TemplateError(
                "A template needs exactly one loop over messages, at its top level."
            )
        self._write = _compile_statement(self.tree, make_escaper(control_strings))

    def render(
        self, messages: Sequence[Mapping], skipped: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the (start, end) offsets of each generation block, in code points.

        To render a chunk of a conversation, pass the number of preceding turns as ``skipped`` and the full turn
        count as ``total``. Concatenating the rendered chunks gives the text of the whole conversation.
        """
        buffer = _RenderBuffer(
            messages, skipped, skipped + len(messages) if total is None else total
        )
        try:
            self._write({}, buffer)
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(f"The template cannot be applied: {error}") from error
        return "".join(buffer.texts), buffer.spans
