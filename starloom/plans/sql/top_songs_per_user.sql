-- Each user's three most played titles.
select user_id, cast(rank as int) as rank, song, plays from (
    select user_id, song, plays, row_number() over (partition by user_id order by plays desc, song asc) as rank
    from (select user_id, song, count(*) as plays from play_log
          where page = 'NextSong' and user_id is not null and song is not null group by 1, 2)
) where rank <= 3
