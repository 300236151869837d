"""Spark SQL builders for serializing names as a PHP array and parsing the string keys out of one.

An array is ``a:N:{``, N key-value pairs, and ``}``. A string is ``s:L:"TEXT";``, where L is the UTF-8 byte length
of TEXT. Nothing is escaped, so only L determines where a string ends, and a regex alone cannot parse every array.

Each function takes a SQL expression and returns one.
"""

_INTEGER_PATTERN = r"r'^i:[+-]?[0-9]+;\z'"
_OTHER_SCALAR_PATTERN = r"r'^(N|b:[01]|d:([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|-?INF|NAN));\z'"
_DECLARED_SIZE_PATTERN = r"""r'(?<=^s:)[0-9]+(?=:")|(?<=^a:)[0-9]+(?=:\{\z)'"""

# Spark copies the ``aggregate`` accumulator at every step. Collecting names in nested chunks (32 fragments, then 32
# such chunks, and so on) bounds the number of times each name is copied.
_FRAGMENT_CHUNK_SIZES = (32_768, 1_024, 32)


def encode_sql(names: str) -> str:
    """Serialize the distinct non-null names, in code point order, as a PHP array that maps each to true."""
    return _let(
        "sorted_names",
        f"sort_array(array_distinct(array_compact({names})))",
        _serialize_names_sql("sorted_names"),
    )


def decode_sql(serialized: str, *, strict: bool) -> str:
    """Extract sorted, distinct top-level string keys. Null or malformed input yields null, or fails if ``strict``."""
    # Fast path: nearly all values are plain name lists, so extract with a regex and validate by re-serializing.
    candidate_keys = """regexp_extract_all(whole, ':"([^"]*)";b:1;', 1)"""
    parse_exprs = [
        _let(
            "guess",
            candidate_keys,
            f"if({_serialize_names_sql('guess')} = whole, guess, NULL)",
        ),
        f"if(startswith(whole, 'a:'), {_parse_keys_sql('whole')}, NULL)",
    ]
    if strict:
        parse_exprs.append(
            "raise_error(concat('malformed PHP array: ', coalesce(whole, 'NULL')))"
        )
    return _let(
        "whole",
        serialized,
        f"sort_array(array_distinct(coalesce({', '.join(parse_exprs)})))",
    )


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _serialize_names_sql(names: str) -> str:
    pairs = f"""transform({names}, name -> concat('s:', octet_length(name), ':"', name, '";b:1;'))"""
    return f"concat('a:', size({names}), ':{{', array_join({pairs}, ''), '}}')"


def _split_fragments_sql(text: str) -> str:
    """Split after each semicolon and brace, and classify each fragment as if it started a token.

    ``kind`` is ``s`` for a string, ``a`` for an array, ``i`` for an integer, ``v`` for any other scalar, or ``}``.
    ``declared`` is the L or N in the token header, and ``text_start`` is the offset of a string's content.
    """
    return f"""transform(regexp_extract_all({text}, '[^;{{}}]+[;{{}}]?|[;{{}}]', 0), piece -> named_struct(
        'size', octet_length(piece),
        'kind', CASE WHEN piece RLIKE {_OTHER_SCALAR_PATTERN} THEN 'v'
                     WHEN piece RLIKE '^[sa}}]' OR piece RLIKE {_INTEGER_PATTERN} THEN left(piece, 1) END,
        'declared', bigint(try_cast(regexp_substr(piece, {_DECLARED_SIZE_PATTERN}) AS int)),
        'text_start', instr(piece, '"')))"""


# Advances parser state ``s`` over fragment ``p``. ``at`` and ``next`` are the byte offsets of the fragment and the next
# token, used to skip fragments inside a string. ``slots`` counts the keys and values remaining in the current array,
# and becomes null on malformed input. ``outer`` is a stack of those counts for the enclosing arrays, innermost first.
_PARSER_STEP_SQL = """named_struct(
    'state', if(s.state.at < s.state.next,
        named_struct('at', s.state.at + p.size, 'next', s.state.next, 'slots', s.state.slots, 'outer', s.state.outer),
        named_struct(
            'at', s.state.at + p.size,
            'next', s.state.at + if(p.kind = 's', p.text_start + p.declared + 2, p.size),
            'slots', CASE
                WHEN s.state.slots = 0
                    THEN if(p.kind = '}', try_cast(substring_index(s.state.outer, ',', 1) AS bigint), NULL)
                WHEN p.kind = 'i' OR p.kind = 'v' AND s.state.slots % 2 = 1 THEN s.state.slots - 1
                WHEN p.kind = 'a' AND s.state.slots % 2 = 1 THEN 2 * p.declared
                WHEN p.kind = 's' THEN if(
                    substring(given.bytes, try_cast(s.state.at + p.text_start + p.declared + 1 AS int), 2) = X'223B',
                    s.state.slots - 1, NULL) END,
            'outer', CASE p.kind WHEN 'a' THEN concat(s.state.slots - 1, ',', s.state.outer)
                                 WHEN '}' THEN substr(s.state.outer, instr(s.state.outer, ',') + 1)
                                 ELSE s.state.outer END)),
    'names', if(s.state.at = s.state.next AND p.kind = 's' AND s.state.slots % 2 = 0 AND s.state.outer = '0,',
        array_append(s.names, string(substring(given.bytes, int(s.state.at) + p.text_start + 1, int(p.declared)))),
        s.names))"""


def _parse_keys_sql(text: str) -> str:
    """Extract the top-level string keys in a single left-to-right pass, tracking byte offsets."""

    def build_fold(level: int, start: str, length: str, state: str, finish: str) -> str:
        acc_init = (
            f"named_struct('state', {state}, 'names', CAST(array() AS array<string>))"
        )
        if level == len(_FRAGMENT_CHUNK_SIZES):
            return f"aggregate(slice(given.pieces, {start}, {length}), {acc_init}, (s, p) -> {_PARSER_STEP_SQL}, done -> {finish})"
        chunk_size = _FRAGMENT_CHUNK_SIZES[level]
        acc = f"before_{level}"
        chunk_start = f"run_{level}"
        chunk_starts = f"sequence({start}, least({start} + {length} - 1, size(given.pieces)), {chunk_size})"
        merged_acc = f"named_struct('state', done.state, 'names', concat({acc}.names, done.names))"
        inner_fold = build_fold(
            level + 1, chunk_start, str(chunk_size), f"{acc}.state", merged_acc
        )
        return f"aggregate({chunk_starts}, {acc_init}, ({acc}, {chunk_start}) -> {inner_fold}, done -> {finish})"

    initial_state = "named_struct('at', 0L, 'next', 0L, 'slots', 1L, 'outer', '')"
    keys_if_complete = (
        "if(done.state.slots = 0 AND done.state.outer = '', done.names, NULL)"
    )
    parser_input = (
        f"named_struct('bytes', binary({text}), 'pieces', {_split_fragments_sql(text)})"
    )
    return _let(
        "given",
        parser_input,
        build_fold(0, "1", "size(given.pieces)", initial_state, keys_if_complete),
    )
