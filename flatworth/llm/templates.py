"""Chat template compiler: parses source into a syntax tree, folds constants and generates Python closures.

The language is a small subset of Jinja, the syntax in which chat templates are usually written:

- ``{{ value }}``, ``{# comment #}``, and ``-`` inside a delimiter to strip adjacent whitespace;
- ``{% for x in items %}`` with ``loop.index``, ``index0``, ``first`` and ``last``; ``{% set x = value %}``;
  ``{% if %}`` with ``elif`` and ``else``; and ``{% generation %}``, which marks text for the training loss;
- strings, integers, ``true``, ``false``, ``none``, lists, ``a.b``, ``a[b]``, ``+ - % ~``, comparisons, ``in``,
  ``not``, ``and``, ``or``, ``a if b else c``, and the filters ``trim``, ``lower``, ``upper`` and ``length``.

Templates are sandboxed by construction: nothing is evaluated as Python, there are no calls, and ``a.b`` looks up
a key, never an attribute. Undefined values evaluate to ``none``, which renders as an empty string.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed."""


class Constant(NamedTuple):
    value: Any


class Variable(NamedTuple):
    name: str


class Operation(NamedTuple):
    function: Callable
    operands: tuple


class Conditional(NamedTuple):
    """A conditional expression or statement."""

    test: tuple
    then: tuple
    otherwise: tuple


class Block(NamedTuple):
    statements: tuple


class Emit(NamedTuple):
    value: tuple


class Assign(NamedTuple):
    name: str
    value: tuple


class Loop(NamedTuple):
    name: str
    items: tuple
    body: Block


class Generation(NamedTuple):
    body: Block


Node = (
    Constant
    | Variable
    | Operation
    | Conditional
    | Block
    | Emit
    | Assign
    | Loop
    | Generation
)


@dataclass
class RenderResult:
    """Rendered text fragments, their total length in code points, and the spans of the generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


def compile_template(
    source: str, constants: Mapping[str, Any]
) -> Callable[..., RenderResult]:
    """Compile a template into a render function that takes its variables as keyword arguments."""
    run = _compile_node(fold(parse(source), constants))

    def render(**variables: Any) -> RenderResult:
        run(variables, result := RenderResult())
        return result

    return render


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    indexable = isinstance(container, list | str) and isinstance(key, int)
    return (
        container[key]
        if indexable and -len(container) <= key < len(container)
        else None
    )


_LITERALS = {"true": True, "false": False, "none": None}
_FILTERS = {
    "trim": lambda value: _to_text(value).strip(),
    "lower": lambda value: _to_text(value).lower(),
    "upper": lambda value: _to_text(value).upper(),
    "length": lambda value: len(value or ()),
}
# Ordered from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, items: item in (items or ()),
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: _to_text(left) + _to_text(right)},
    {"%": lambda left, right: operator.index(left) % right},
)
_STRING = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_WORD = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_TAG = re.compile(
    rf"""\{{(?:(#)(-?).*?(-?)#|([{{%])(-?)((?:{_STRING}|[^'"])*?)(-?)[}}%])\}}""",
    re.DOTALL,
)


def parse(source: str) -> Block:
    return _Parser(source).block("end of template")[0]


def _tokens(source: str) -> Iterator[str | Constant]:
    """Tokenize the source, yielding literal text as constants and tag delimiters and contents as strings."""
    pos, strip_leading = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[pos : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}.")
        text = text.lstrip() if strip_leading else text
        yield Constant(text.rstrip() if tag and (tag[2] or tag[5]) else text)
        if tag:
            pos, strip_leading = tag.end(), tag[3] or tag[7]
            if not tag[1]:
                yield from ("{" + tag[4], *_WORD.findall(tag[6]), tag[0][-2:])
    yield from ("{%", "end of template")


class _Parser:
    """Recursive descent parser for template tokens."""

    def __init__(self, source: str):
        self._tokens = deque(_tokens(source))

    def _accept(self, *expected: str) -> str | None:
        return self._tokens.popleft() if self._tokens[0] in expected else None

    def _expect(self, *expected: str) -> str:
        if self._tokens[0] not in expected:
            raise TemplateError(
                f"Expected {' or '.join(expected)}, found {self._tokens[0]}."
            )
        return self._tokens.popleft()

    def _name(self) -> str:
        if not self._tokens[0].isidentifier():
            raise TemplateError(f"Expected a name, found {self._tokens[0]}.")
        return self._tokens.popleft()

    def _value_before(self, closing: str) -> Node:
        value = self._value()
        self._expect(closing)
        return value

    def block(self, *end_keywords: str) -> tuple[Block, str]:
        """Parse statements until a tag starts with one of ``end_keywords``. Return the block and that keyword."""
        statements = []
        while True:
            if self._accept("{{"):
                statements.append(Emit(self._value_before("}}")))
            elif not self._accept("{%"):
                statements.append(Emit(self._tokens.popleft()))
            elif (
                keyword := self._expect(*end_keywords, "if", "for", "set", "generation")
            ) in end_keywords:
                return Block(tuple(statements)), keyword
            else:
                statements.append(self._statement(keyword))
                self._expect("%}")

    def _statement(self, keyword: str) -> Node:
        if keyword == "generation":
            self._expect("%}")
            return Generation(self.block("endgeneration")[0])
        if keyword in ("set", "for"):
            name = self._name()
            if self._expect("=" if keyword == "set" else "in") == "=":
                return Assign(name, self._value())
            return Loop(name, self._value_before("%}"), self.block("endfor")[0])
        test = self._value_before("%}")
        then, end_keyword = self.block("elif", "else", "endif")
        if end_keyword == "else":
            self._expect("%}")
            return Conditional(test, then, self.block("endif")[0])
        return Conditional(
            test, then, self._statement("if") if end_keyword == "elif" else Block(())
        )

    def _value(self) -> Node:
        value = self._either()
        if self._accept("if"):
            return Conditional(
                self._either(),
                value,
                self._value() if self._accept("else") else Constant(None),
            )
        return value

    def _either(self) -> Node:
        value = self._both()
        return (
            Conditional(value, value, self._either()) if self._accept("or") else value
        )

    def _both(self) -> Node:
        value = self._negation()
        return Conditional(value, self._both(), value) if self._accept("and") else value

    def _negation(self) -> Node:
        return (
            Operation(operator.not_, (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Node:
        if precedence == len(_OPERATORS):
            return self._postfix()
        value = self._binary(precedence + 1)
        while symbol := self._accept(*_OPERATORS[precedence]):
            value = Operation(
                _OPERATORS[precedence][symbol], (value, self._binary(precedence + 1))
            )
        return value

    def _postfix(self) -> Node:
        value = self._atom()
        while symbol := self._accept(".", "[", "|"):
            if symbol == "|":
                value = Operation(_FILTERS[self._expect(*_FILTERS)], (value,))
            else:
                value = Operation(
                    _get_item,
                    (
                        value,
                        (
                            Constant(self._name())
                            if symbol == "."
                            else self._value_before("]")
                        ),
                    ),
                )
        return value

    def _atom(self) -> Node:
        if self._accept("("):
            return self._value_before(")")
        if self._accept("-"):
            return Operation(operator.neg, (self._postfix(),))
        if self._accept("["):
            items = [self._value()]
            while self._expect(",", "]") == ",":
                items.append(self._value())
            return Operation(lambda *values: list(values), tuple(items))
        if re.fullmatch(rf"{_STRING}|0|[1-9][0-9]*", self._tokens[0], re.DOTALL):
            return Constant(
                ast.literal_eval(self._tokens.popleft().replace("\n", r"\n"))
            )
        name = self._name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Variable(name)
        )


def fold(node: Node, constants: Mapping[str, Any]) -> Node:
    """Substitute constants, fold constant expressions, eliminate dead branches and merge adjacent text."""
    match node:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Operation(function, operands):
            operands = tuple(fold(operand, constants) for operand in operands)
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(function(*(operand.value for operand in operands)))
            return Operation(function, operands)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test, constants), Constant):
                return fold(then if test.value else otherwise, constants)
            return Conditional(test, fold(then, constants), fold(otherwise, constants))
        case Assign(name) | Loop(name) if name in constants:
            raise TemplateError(f"{name} is a constant.")
        case Assign(name, value):
            return Assign(name, fold(value, constants))
        case Loop(name, items, body):
            return Loop(name, fold(items, constants), fold(body, constants))
        case Emit(child) | Generation(child):
            return type(node)(fold(child, constants))
        case Block(statements):
            return Block(
                tuple(
                    _merge_adjacent_text(
                        [fold(statement, constants) for statement in statements]
                    )
                )
            )
    return node


def _merge_adjacent_text(statements: list[Node]) -> Iterator[Node]:
    text = ""
    for outer in statements:
        for statement in outer.statements if isinstance(outer, Block) else [outer]:
            if isinstance(statement, Emit) and isinstance(statement.value, Constant):
                text += _to_text(statement.value.value)
                continue
            if text:
                yield Emit(Constant(text))
            text = ""
            yield statement
    if text:
        yield Emit(Constant(text))


def _compile_node(node: Node) -> Callable[[dict, RenderResult], Any]:
    """Compile a node into a closure taking ``(scope, out)``. The tree is traversed once, never at render time."""
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Variable(name):
            return lambda scope, out: scope.get(name)
        case Operation(function, operands):
            evaluators = [_compile_node(operand) for operand in operands]
            return lambda scope, out: function(
                *[evaluate(scope, out) for evaluate in evaluators]
            )
        case Conditional():
            test, then, otherwise = map(_compile_node, node)
            return lambda scope, out: (then if test(scope, out) else otherwise)(
                scope, out
            )
        case Assign(name, value):
            evaluate = _compile_node(value)
            return lambda scope, out: scope.update({name: evaluate(scope, out)})
        case Block(statements):
            steps = [_compile_node(statement) for statement in statements]

            def run(scope: dict, out: RenderResult) -> None:
                for step in steps:
                    step(scope, out)

        case Emit(value):
            evaluate = _compile_node(value)

            def run(scope: dict, out: RenderResult) -> None:
                out.pieces.append(text := _to_text(evaluate(scope, out)))
                out.length += len(text)

        case Loop(name, items, body):
            evaluate, run_body = _compile_node(items), _compile_node(body)

            def run(scope: dict, out: RenderResult) -> None:
                values = evaluate(scope, out) or ()
                for i, item in enumerate(values):
                    loop = {
                        "index0": i,
                        "index": i + 1,
                        "first": i == 0,
                        "last": i == len(values) - 1,
                    }
                    run_body(scope | {name: item, "loop": loop}, out)

        case Generation(body):
            run_body = _compile_node(body)

            def run(scope: dict, out: RenderResult) -> None:
                start = out.length
                n_previous_spans = len(out.spans)
                run_body(scope, out)
                out.spans[n_previous_spans:] = [(start, out.length)]

    return run
