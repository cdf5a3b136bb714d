"""Declared schemas of the input tables. Timestamps are timezone-naive and interpreted as UTC."""

_COMPOUND_SCHEMA = """
    zinc_id string, smiles string, mwt double, logp double, reactive string, purchasable string,
    tranche_name string, sps double, fraction_csp3 double, ring_count bigint, ecfp array<float>
"""

SCHEMAS = {
    "raw_structures": """
        record_id bigint, smiles string, supplier string, props_json string, logp_measured double,
        sent_at timestamp_ntz
    """,
    "atom_types": "symbol string, aromatic boolean, n_h int, mass double, logp_increment double",
    "compounds": _COMPOUND_SCHEMA,
    "compound_changes": f"""
        change_id bigint, commit_version bigint, committed_at timestamp_ntz, change_type string, {_COMPOUND_SCHEMA}
    """,
    "search_queries": "query_id bigint, smiles string, bitstring string, num_results int",
    "agent_requests": """
        request_id bigint, received_at timestamp_ntz, response_id string,
        input_items array<struct<id: string, role: string, content: string>>,
        custom_inputs map<string, string>, context struct<conversation_id: string, user_id: string>,
        error_text string
    """,
    "agent_events": """
        request_id bigint, seq bigint, ts timestamp_ntz, kind string, ends_update boolean, message_id string,
        content string, blocks array<string>,
        calls array<struct<call_index: int, id: string, name: string, args: string>>,
        tool_call_id string, meta_json string
    """,
    "memory_ops": """
        op_id bigint, ts timestamp_ntz, user_id string, op string, memory_key string, value_json string,
        query_text string, embedding array<float>
    """,
    "cancer_cases": """
        case_id bigint, revision int, reported_on date, country string, cancer_type string, sex string,
        age_band string, diagnosed_on date, last_seen_on date, died boolean
    """,
    "populations": "country string, pop_year int, sex string, age_band string, people bigint",
    "trials": """
        trial_id bigint, phase string, indication string, drug string, sponsor string, country string,
        start_date date, enrollment bigint, responders bigint, pfs_months double, os_months double,
        hazard_ratio double, hr_low double, hr_high double, zinc_id string, comparator_zinc_id string
    """,
    "adverse_events": """
        report_id bigint, trial_id bigint, patient_no int, term string, grade int, onset_on date,
        reported_at timestamp_ntz
    """,
    "drawn_structures": "record_id bigint, smiles string, other_smiles string",
    "research_questions": """
        question_id bigint, question string, measure string, cancer_types array<string>, countries array<string>,
        sexes array<string>, age_bands array<string>, drugs array<string>, phases array<string>, year_from int,
        year_to int, smiles string, top_n int
    """,
    "documents": "doc_id bigint, text string, source string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Catalog columns excluding the fingerprint, with the key first.
COMPOUND_SCALARS = [
    "zinc_id",
    "smiles",
    "mwt",
    "logp",
    "reactive",
    "purchasable",
    "tranche_name",
    "sps",
    "fraction_csp3",
    "ring_count",
]
COMPOUND_COLUMNS = [*COMPOUND_SCALARS, "ecfp"]
