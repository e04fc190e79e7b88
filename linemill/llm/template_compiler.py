"""Chat template compiler: folds constants, then compiles each AST node to a Python closure.

Templates are sandboxed by the `OPERATIONS` allowlist. They cannot access attributes or methods of
Python objects, and can only loop over values that are passed in or written as literals.
"""

import operator
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field

from linemill.llm import template_syntax as syntax
from linemill.llm.template_syntax import (
    Body,
    Constant,
    Expression,
    Output,
    TemplateError,
)

Scope = dict[str, object]
EVALUATION_ERRORS = (TypeError, ValueError, ArithmeticError, LookupError)


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Look up a key or index. Return None if it is missing, as for an undefined variable."""
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, (list, str)) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


def _raise_template_error(message: object) -> None:
    raise TemplateError(_to_text(message))


OPERATIONS: dict[str, Callable] = {
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "list": lambda *items: list(items),
    "item": _get_item,
    "slice": lambda items, start, stop: items[start:stop],
    "|default": lambda value, default: default if value is None else value,
    "|join": lambda items, separator="": _to_text(separator).join(map(_to_text, items)),
    "|length": len,
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|trim": lambda value: _to_text(value).strip(),
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "raise_exception()": _raise_template_error,
}


@dataclass
class RenderOutput:
    """Buffer of rendered text, with the code point `spans` written by generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.parts)


RenderStep = Callable[[Scope, RenderOutput], None]


def compile_template(
    source: str, constants: Mapping[str, object]
) -> Callable[..., RenderOutput]:
    """Compile `source` to a render function that takes extra variables as keyword arguments."""
    render_body = _compile_body(fold_constants(syntax.parse(source), dict(constants)))

    def render(**variables: object) -> RenderOutput:
        out = RenderOutput()
        try:
            render_body({**variables, **constants}, out)
        except EVALUATION_ERRORS as error:
            raise TemplateError(str(error)) from error
        return out

    return render


def fold_constants(body: Body, constants: Scope) -> Body:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent static text.

    Variables that the body may assign are removed from `constants` in place.
    """
    merged: list[syntax.Statement] = []
    for statement in body:
        for folded in _fold_statement(statement, constants):
            match merged[-1:], folded:
                case _, Output(Constant("" | None)):
                    pass
                case [Output(Constant(previous))], Output(Constant(value)):
                    merged[-1] = Output(Constant(_to_text(previous) + _to_text(value)))
                case _:
                    merged.append(folded)
    return tuple(merged)


def _fold_statement(
    statement: syntax.Statement, constants: Scope
) -> Iterator[syntax.Statement]:
    match statement:
        case Output(syntax.Apply("~", operands)):
            yield from fold_constants(tuple(map(Output, operands)), constants)
        case Output(value):
            yield Output(_fold_expression(value, constants))
        case syntax.Assign(name, value):
            yield syntax.Assign(name, _fold_expression(value, constants))
            constants.pop(name, None)
        case syntax.If(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                yield from fold_constants(then if test.value else otherwise, constants)
            else:
                yield syntax.If(
                    test,
                    fold_constants(then, constants),
                    fold_constants(otherwise, constants),
                )
        case syntax.For(name, items, body):
            loop_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            yield syntax.For(
                name,
                _fold_expression(items, constants),
                fold_constants(body, loop_constants),
            )
        case syntax.Generation(body):
            yield syntax.Generation(fold_constants(body, constants))


def _fold_expression(expression: Expression, constants: Scope) -> Expression:
    match expression:
        case syntax.Name(name) if name in constants:
            return Constant(constants[name])
        case syntax.Conditional(test, then, otherwise):
            test, then, otherwise = (
                _fold_expression(node, constants) for node in (test, then, otherwise)
            )
            if isinstance(test, Constant):
                return then if test.value else otherwise
            return syntax.Conditional(test, then, otherwise)
        case syntax.Apply(operation, operands):
            if operation not in OPERATIONS:
                raise TemplateError(f"{operation} is not allowed in a template")
            operands = tuple(
                _fold_expression(operand, constants) for operand in operands
            )
            if all(isinstance(operand, Constant) for operand in operands):
                # Defer errors to render time, since the expression may never be evaluated.
                with suppress(*EVALUATION_ERRORS):
                    return Constant(
                        OPERATIONS[operation](*(operand.value for operand in operands))
                    )
            return syntax.Apply(operation, operands)
    return expression


def _compile_expression(expression: Expression) -> Callable[[Scope], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case syntax.Name(name):
            return lambda scope: scope.get(name)
        case syntax.Conditional(test, then, otherwise):
            condition, if_true, if_false = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
        case syntax.Apply(operation, operands):
            func = OPERATIONS[operation]
            arguments = list(map(_compile_expression, operands))
            return lambda scope: func(*[argument(scope) for argument in arguments])


def _compile_body(body: Body) -> RenderStep:
    steps = list(map(_compile_statement, body))

    def render_body(scope: Scope, out: RenderOutput) -> None:
        for step in steps:
            step(scope, out)

    return render_body


def _compile_statement(statement: syntax.Statement) -> RenderStep:
    match statement:
        case Output(value):
            return _compile_output(_compile_expression(value))
        case syntax.Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, out: scope.update({name: evaluate(scope)})
        case syntax.If(test, then, otherwise):
            condition = _compile_expression(test)
            if_true = _compile_body(then)
            if_false = _compile_body(otherwise)
            return lambda scope, out: (if_true if condition(scope) else if_false)(
                scope, out
            )
        case syntax.For(name, items, body):
            return _compile_loop(name, _compile_expression(items), _compile_body(body))
        case syntax.Generation(body):
            return _compile_generation_block(_compile_body(body))


def _compile_output(evaluate: Callable[[Scope], object]) -> RenderStep:
    def render_output(scope: Scope, out: RenderOutput) -> None:
        out.parts.append(text := _to_text(evaluate(scope)))
        out.length += len(text)

    return render_output


def _compile_loop(
    name: str, evaluate: Callable[[Scope], object], body: RenderStep
) -> RenderStep:
    def render_loop(scope: Scope, out: RenderOutput) -> None:
        items = evaluate(scope) or []
        for index, item in enumerate(items):
            loop_counters = {"index0": index, "index": index + 1, "length": len(items)}
            loop_flags = {"first": index == 0, "last": index + 1 == len(items)}
            body({**scope, name: item, "loop": loop_counters | loop_flags}, out)

    return render_loop


def _compile_generation_block(body: RenderStep) -> RenderStep:
    def render_generation_block(scope: Scope, out: RenderOutput) -> None:
        start = out.length
        num_prior_spans = len(out.spans)
        body(scope, out)
        # The outer block's span replaces the spans of any nested generation blocks.
        out.spans[num_prior_spans:] = [(start, out.length)]

    return render_generation_block
