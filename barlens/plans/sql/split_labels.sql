-- The labelled bars in time order, with the first four fifths marked for training.
WITH labelled AS (
    SELECT *, row_number() OVER (ORDER BY bar_ts, symbol) AS place
    FROM forward_targets
    WHERE future_return IS NOT NULL
), cut AS (
    SELECT bar_ts FROM labelled WHERE place = (SELECT ceil(4 * count(*) / 5) FROM labelled)
)
SELECT *, if(bar_ts <= (SELECT bar_ts FROM cut), 'train', 'test') AS split FROM labelled
