"""Chat template compiler: applies constant folding and generates closures for rendering."""

import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from loglantern.llm.template_syntax import Node, TemplateError, parse_template


def escape(text: str) -> str:
    """Escape `<|`, the prefix of every control token. Reversible with `unescape`."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse the `escape` or `escape_line` filter."""
    return re.sub(
        r"(?s)\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text
    )


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    in_range = isinstance(container, (list, str)) and -len(container) <= key < len(
        container
    )
    return container[key] if in_range else None


# Allowlist of expression operations. Names prefixed with `|` are filters.
_OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "[]": _get_item,
    "list": lambda *items: list(items),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|escape": lambda value: escape(_to_text(value)),
    "|escape_line": lambda value: escape(_to_text(value)).replace("\n", "\\n"),
    "|join": lambda items, separator="": _to_text(separator).join(map(_to_text, items)),
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}


@dataclass
class RenderOutput:
    """Rendered text and the spans (code point offsets) produced by `generation` blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Expression = Callable[[dict], object]
Statement = Callable[[dict, RenderOutput], None]
TurnRenderer = Callable[[dict, int, int], tuple[str, list[tuple[int, int]]]]


def compile_chat_template(
    source: str, constants: Mapping[str, object] | None = None
) -> TurnRenderer:
    """Compile a template into a function from (message, index, message count) to (text, loss spans).

    The template must have exactly one top-level loop over `messages`, in which `loop` exposes
    `index`, `index0`, `first`, `last` and `length`. Content before the loop is rendered with the
    first message and content after it with the last. A `set` inside a loop is scoped to its
    iteration, so messages are independent and can be rendered in any task. `constants` holds the
    strings, numbers, lists and dicts that the template may reference. Unknown names and filters
    fail at compile time rather than on the executors.
    """
    statements = fold_constants(
        parse_template(source), dict(constants or {}), set()
    ).children
    loop_indices = [i for i, node in enumerate(statements) if node.kind == "turns"]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a chat template needs exactly one top-level loop over messages"
        )
    message_loop = statements[loop_indices[0]]
    render_prefix = _compile_statement(
        Node("block", None, statements[: loop_indices[0]])
    )
    render_suffix = _compile_statement(
        Node("block", None, statements[loop_indices[0] + 1 :])
    )
    render_body = _compile_statement(message_loop.children[0])
    loop_variable = message_loop.value

    def render(
        message: dict, index: int, count: int
    ) -> tuple[str, list[tuple[int, int]]]:
        output = RenderOutput()
        if index == 0:
            render_prefix({}, output)
        render_body(
            {loop_variable: message, "loop": _build_loop_context(index, count)}, output
        )
        if index == count - 1:
            render_suffix({}, output)
        return "".join(output.parts), output.spans

    return render


def fold_constants(
    node: Node, constants: dict[str, object], runtime_names: set[str]
) -> Node:
    """Evaluate expressions that depend only on `constants` and eliminate dead branches.

    Mutates `constants` and `runtime_names` as `set` statements are visited.
    """
    kind, value, children = node
    if kind == "name":
        if value not in constants and value not in runtime_names:
            raise TemplateError(f"unknown name {value!r}")
        return Node("constant", constants[value]) if value in constants else node
    if kind == "for":
        return _fold_loop(node, constants, runtime_names)
    if kind in ("if", "choice", "and", "or"):
        return _fold_branches(node, constants, runtime_names)
    node = Node(
        kind,
        value,
        tuple(fold_constants(child, constants, runtime_names) for child in children),
    )
    is_constant = all(child.kind == "constant" for child in node.children)
    if kind == "block":
        return _flatten_block(node)
    if kind == "set":
        constants.pop(value, None)
        runtime_names.add(value)
        if is_constant:
            constants[value] = node.children[0].value
    if kind == "operation":
        if value not in _OPERATIONS:
            raise TemplateError(f"unknown filter {value[1:]!r}")
        if is_constant:
            return Node("constant", _expression(node)({}))
    return node


def _fold_loop(
    node: Node, constants: dict[str, object], runtime_names: set[str]
) -> Node:
    iterable, body = node.children
    loop_names = {node.value, "loop"}
    body_constants = {
        name: value for name, value in constants.items() if name not in loop_names
    }
    body = fold_constants(body, body_constants, runtime_names | loop_names)
    if iterable == Node("name", "messages"):
        return Node("turns", node.value, (body,))
    return Node(
        "for", node.value, (fold_constants(iterable, constants, runtime_names), body)
    )


def _fold_branches(
    node: Node, constants: dict[str, object], runtime_names: set[str]
) -> Node:
    condition = fold_constants(node.children[0], constants, runtime_names)
    branches = node.children[1:]
    if condition.kind == "constant":
        if node.kind in ("and", "or"):
            short_circuits = bool(condition.value) == (node.kind == "or")
            return (
                condition
                if short_circuits
                else fold_constants(branches[0], constants, runtime_names)
            )
        return fold_constants(
            branches[0 if condition.value else 1], constants, runtime_names
        )
    scopes = [dict(constants) for _ in branches]
    folded = [
        fold_constants(branch, scope, runtime_names)
        for branch, scope in zip(branches, scopes)
    ]
    # A variable that any branch may reassign is no longer a compile-time constant.
    reassigned_names = [
        name
        for name in constants
        if any(scope.get(name, scope) != constants[name] for scope in scopes)
    ]
    assignments = [
        Node("set", name, (Node("constant", constants.pop(name)),))
        for name in reassigned_names
    ]
    result = Node(node.kind, node.value, (condition, *folded))
    return Node("block", None, (*assignments, result)) if assignments else result


def _flatten_block(block: Node) -> Node:
    """Inline nested blocks and merge adjacent constant output nodes."""

    def is_literal(node: Node) -> bool:
        return node.kind == "output" and node.children[0].kind == "constant"

    statements: list[Node] = []
    for child in block.children:
        for node in child.children if child.kind == "block" else (child,):
            if is_literal(node):
                text = _to_text(node.children[0].value)
                if statements and is_literal(statements[-1]):
                    text = statements.pop().children[0].value + text
                if not text:
                    continue
                node = Node("output", None, (Node("constant", text),))
            statements.append(node)
    return Node("block", None, tuple(statements))


def _build_loop_context(index: int, count: int) -> dict[str, object]:
    return {
        "index": index + 1,
        "index0": index,
        "first": index == 0,
        "last": index == count - 1,
        "length": count,
    }


def _expression(node: Node) -> Expression:
    kind, value = node.kind, node.value
    operands = [_expression(child) for child in node.children]
    if kind == "constant":
        return lambda scope: value
    if kind == "name":
        return lambda scope: scope.get(value)
    if kind == "and":
        return lambda scope: operands[0](scope) and operands[1](scope)
    if kind == "or":
        return lambda scope: operands[0](scope) or operands[1](scope)
    if kind == "choice":
        return lambda scope: (
            operands[1](scope) if operands[0](scope) else operands[2](scope)
        )
    operation = _OPERATIONS[value]

    def apply_operation(scope: dict) -> object:
        arguments = [operand(scope) for operand in operands]
        try:
            return operation(*arguments)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"cannot apply {value}: {error}") from error

    return apply_operation


def _compile_statement(node: Node) -> Statement:
    kind, name = node.kind, node.value
    if kind == "turns":
        raise TemplateError("the loop over messages must be at the top level")
    num_expressions = 0 if kind in ("block", "generation") else 1
    evaluate = _expression(node.children[0]) if num_expressions else None
    bodies = [_compile_statement(child) for child in node.children[num_expressions:]]

    def run_block(scope: dict, output: RenderOutput) -> None:
        for body in bodies:
            body(scope, output)

    def run_output(scope: dict, output: RenderOutput) -> None:
        output.parts.append(_to_text(evaluate(scope)))
        output.length += len(output.parts[-1])

    def run_set(scope: dict, _: RenderOutput) -> None:
        scope[name] = evaluate(scope)

    def run_if(scope: dict, output: RenderOutput) -> None:
        bodies[0 if evaluate(scope) else 1](scope, output)

    def run_for(scope: dict, output: RenderOutput) -> None:
        items = evaluate(scope) or ()
        for index, item in enumerate(items):
            bodies[0](
                scope | {name: item, "loop": _build_loop_context(index, len(items))},
                output,
            )

    def run_generation(scope: dict, output: RenderOutput) -> None:
        begin = output.length
        num_spans = len(output.spans)
        bodies[0](scope, output)
        output.spans[num_spans:] = (
            [(begin, output.length)] if output.length > begin else []
        )

    handlers = {
        "block": run_block,
        "output": run_output,
        "set": run_set,
        "if": run_if,
        "for": run_for,
        "generation": run_generation,
    }
    return handlers[kind]
