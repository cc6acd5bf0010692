-- Each identified user's latest event, ties to the greatest values.
select user_id, first_name, last_name, gender, level, artist, auth, item_in_session, length, location, method, page,
       registration, session_id, song, status, ts, user_agent
from (select *, row_number() over (partition by user_id order by ts desc nulls first, first_name desc nulls first,
      last_name desc nulls first, gender desc nulls first, level desc nulls first, artist desc nulls first,
      auth desc nulls first, item_in_session desc nulls first, length desc nulls first, location desc nulls first,
      method desc nulls first, page desc nulls first, registration desc nulls first, session_id desc nulls first,
      song desc nulls first, status desc nulls first, user_agent desc nulls first) as rn
      from play_log where user_id is not null) where rn = 1
