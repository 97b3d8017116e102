-- Component ids and percentages per blend spec and beam, in spec order.
WITH c AS (SELECT spec_id, trim(yarn_type) yarn_type, trim(yarn_color) yarn_color, unnest(components) c, generate_subscripts(components, 1) i
           FROM yarn_specs WHERE len(components) > 0)
SELECT spec_id, yarn_type, yarn_color, c.beam beam, list(trim(c.comp_type) || '-' || trim(c.comp_color) ORDER BY i) component_ids,
       list(c.pct ORDER BY i) pcts, CAST(count(*) AS INTEGER) n_components
FROM c GROUP BY spec_id, yarn_type, yarn_color, c.beam
