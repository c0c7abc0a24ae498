-- The public product table ordered by socket (lower-cased) and name.
SELECT row_number() OVER (ORDER BY lower(socket), model, id)::BIGINT AS rank,
       id, model, maker, socket, link, biospage, heldversion
FROM models
WHERE link IS NOT NULL AND link <> '' AND biospage IS NOT NULL AND biospage <> ''
