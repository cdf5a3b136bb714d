WITH parsed AS (SELECT *, if(json_valid(props_json), props_json, NULL) AS props FROM raw_structures)
SELECT record_id, smiles, supplier,
       if(json_type(props, '$.SPS') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(props ->> '$.SPS' AS DOUBLE), NULL)
           AS sps,
       if(json_type(props, '$.FractionCSP3') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(props ->> '$.FractionCSP3' AS DOUBLE), NULL) AS fraction_csp3,
       CASE WHEN coalesce(props_json, '') = '' THEN 'missing' WHEN json_type(props) = 'OBJECT' THEN 'ok'
            ELSE 'malformed' END AS status
FROM parsed
