WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND label IS NOT NULL
        AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable anchor JOIN usable other ON len(anchor.vector) = len(other.vector)
    WHERE anchor.vec_id % 50 = 0 AND anchor.vec_id != other.vec_id
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score,
        (row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id))::INT
            AS positive_rank
    FROM scored
    WHERE alike
    QUALIFY positive_rank <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT
        AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score, positive_rank
FROM positives JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
